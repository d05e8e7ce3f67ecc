"""Record linkage models that learn which entries refer to the same person."""
