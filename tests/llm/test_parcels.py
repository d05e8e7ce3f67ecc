import numpy as np
import pyarrow as pa
import pytest

from tallyroll.llm import passages
from tallyroll.llm.parcels import ParcelCodec, fit_dictionary
from tests.llm.corpora import generate_text


@pytest.fixture(scope="module")
def dictionary(spark) -> bytes:
    return fit_dictionary(
        spark.createDataFrame(
            [(generate_text(i, 200).encode(),) for i in range(500)], "text binary"
        ),
        500,
    )


@pytest.fixture(scope="module")
def load() -> pa.Table:
    """Return passages held out from dictionary training. Every seventh has null text, as if deduplicated."""
    texts = [generate_text(1000 + i, 300).encode() for i in range(40)]
    batch = pa.record_batch(
        {"doc": np.arange(-20, 20) * 2**50, "variant": np.arange(40), "text": texts}
    )
    table = pa.concat_tables(passages.cut(batch, 100))
    texts_with_nulls = [
        text if i % 7 else None for i, text in enumerate(table["text"].to_pylist())
    ]
    return table.drop_columns("text").append_column(
        "text", pa.array(texts_with_nulls, pa.large_binary())
    )


@pytest.mark.parametrize("is_fitted", [True, False])
@pytest.mark.parametrize("buckets", [1, 50, 2**30])
def test_passages_round_trip_and_are_bucketed_by_key(
    load, dictionary, buckets, is_fitted
):
    codec = ParcelCodec(dictionary if is_fitted else b"")
    packed = codec.pack(load, np.arange(len(load)), buckets)
    actual = [
        (bucket, *passage.values())
        for i, bucket in enumerate(packed["bucket"].to_pylist())
        for passage in codec.unpack(packed["parcel"][i : i + 1]).to_pylist()
    ]
    expected = [
        ((key >> 32) % buckets, *location, key % 2**32, text is not None, text or b"")
        for *location, key, text in map(dict.values, load.to_pylist())
    ]
    assert sorted(actual) == sorted(expected)


def test_dictionary_improves_compression_of_single_passages(load, dictionary):
    size_with_dict, size_without_dict = (
        ParcelCodec(dict_data).pack(load, np.arange(len(load)), 2**30).nbytes
        for dict_data in (dictionary, b"")
    )
    assert size_with_dict < 0.8 * size_without_dict


@pytest.mark.parametrize("texts", [[], [b"a"], [b"a" * 5000] * 300])
def test_degenerate_samples_produce_usable_dictionary(spark, load, texts):
    sample_df = spark.createDataFrame([(text,) for text in texts], "text binary")
    codec = ParcelCodec(fit_dictionary(sample_df, len(texts)))
    assert len(
        codec.unpack(codec.pack(load, np.arange(len(load)), 3)["parcel"])
    ) == len(load)
