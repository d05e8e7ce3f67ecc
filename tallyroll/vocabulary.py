"""Spanish labels and column headers used by analysts and field staff."""

# Alert types.
TYPO_ALERT = "Posible_Error_Digitacion"
SHARED_ID_ALERT = "IDs_Compartidos_Mismo_Documento"

# Decisions an analyst can record for an alert.
KEEP_FIRST = "Mantener_ID1"
KEEP_SECOND = "Mantener_ID2"
DIFFERENT_PEOPLE = "Personas_Distintas"

# Verification status of a participant.
CONFIRMED = "Confirmado"
IN_REVIEW = "En_Revision"
PENDING = "Pendiente_Verificacion"

# The six headline metrics, in reporting order.
HEADLINE_METRICS = (
    "Total Únicos",
    "Múltiples Programas",
    "Un Solo Programa",
    "Confirmados",
    "En Revisión",
    "Pendientes",
)

# Placeholder values entered when a person presented no ID document.
MISSING_ID_PLACEHOLDERS = ("", "0", "NA")

# Placeholder values that field staff enter when they could not find an ID.
EMPTY_ANSWERS = ("", "NA")

# Formatting for lists serialized into a single cell.
NAME_SEPARATOR = " | "
PROGRAM_SEPARATOR = ", "
UNKNOWN_NAME = "NA"
TRUNCATED_NAMES_SUFFIX = "… (lista completa en alert_queue_names)"

# Maps internal column names to their headers in delivered rosters, review sheets and deliverables.
COLUMN_HEADERS = {
    "name": "Nombre",
    "id": "Identificacion",
    "source": "Fuente_Datos",
    "id_1": "ID_Sospechoso_1",
    "id_2": "ID_Sospechoso_2",
    "names": "Nombres_Asociados",
    "distance": "Distancia",
    "alert_type": "Tipo_Alerta",
    "alert_key": "Clave_Alerta",
    "decision": "Decision_Analista",
    "correct_id": "ID_Correcto",
    "comments": "Comentarios",
    "primary_name": "Nombre_Principal",
    "occurrences": "Veces_Aparece",
    "programs": "Programas_Participados",
    "program_count": "Cantidad_Programas",
    "name_count": "Nombres_Diferentes",
    "status": "Estado_Verificacion",
    "metric": "Metrica",
    "n": "Cantidad",
    "pct": "Porcentaje",
    "decision_row": "Fila",
    "row_ord": "Numero_Registro",
    "source_ord": "Numero_Fuente",
    "birth_date": "Fecha_Nacimiento",
    "sex": "Sexo",
    "town": "Municipio",
    "phone": "Telefono",
    "notes": "Notas",
    "recorded_at": "Fecha_Registro",
    "received_at": "Fecha_Recepcion",
    "file_id": "Numero_Archivo",
    "folder": "Carpeta",
    "file_name": "Archivo",
    "modified_at": "Fecha_Archivo",
    "sheet_row": "Fila_Archivo",
    "other_cells": "Otras_Celdas",
    "sheet": "Hoja",
    "outcome": "Resultado",
    "sheet_rows": "Filas",
    "entries_changed": "Registros_Cambiados",
    "notice": "Aviso",
}
