"""Table schemas shared between jobs, from raw input files to the star schema.

Column names are in Spanish to match the source systems: pais (country), poblacion (population),
tasa de envejecimiento (ageing rate), hospedaje (lodging), comida (food), transporte (transport),
entretenimiento (entertainment), bajo (low), promedio (average), hechos (facts), archivo (file).
"""

from viatica.tables import Field, Table, fields, fields_of_type

MONEY_TYPE = "decimal(10,2)"
MONEY_SUM_TYPE = "decimal(13,2)"
RATE_TYPE = "decimal(5,2)"

CATEGORIES = ("hospedaje", "comida", "transporte", "entretenimiento")
COST_COLUMNS = tuple(f"costo_{category}_promedio" for category in CATEGORIES)
PRICE_COLUMNS = (*COST_COLUMNS, "precio_big_mac")
MEASURE_COLUMNS = ("poblacion", "tasa_envejecimiento", *PRICE_COLUMNS)
ATTRIBUTE_COLUMNS = ("capital", "continente", "region")
IDENTITY_COLUMNS = ("nombre_pais", *ATTRIBUTE_COLUMNS)
RECORD_COLUMNS = (*IDENTITY_COLUMNS, *MEASURE_COLUMNS)

_CONTINENT_FIELD = Field("continente", "string", max_length=50)
_ATTRIBUTE_FIELDS = (
    Field("capital", "string", max_length=100),
    _CONTINENT_FIELD,
    Field("region", "string", max_length=100),
)
_AGEING_MEASURE_FIELDS = fields(
    poblacion="decimal(24,6)", tasa_de_envejecimiento=RATE_TYPE
)
_COST_MEASURE_FIELDS = fields(
    poblacion="bigint",
    costo_bajo_hospedaje=MONEY_TYPE,
    costo_promedio_comida=MONEY_TYPE,
    costo_bajo_transporte=MONEY_TYPE,
    costo_promedio_entretenimiento=MONEY_TYPE,
)
_TIMESTAMP_FIELDS = fields_of_type("timestamp_ntz", "observado_en", "insertado_en")

# Raw input files. A row's position is its source file and line number.

POSITION_FIELDS = fields(archivo="string", num_linea="bigint")
POSITION_COLUMNS = tuple(field.name for field in POSITION_FIELDS)

AGEING_FILE = Table(
    "csv_envejecimiento",
    (
        Field("id_pais", "bigint", required=True),
        Field("nombre_pais", "string", max_length=100, required=True),
        *_ATTRIBUTE_FIELDS,
        *_AGEING_MEASURE_FIELDS,
    ),
)
COST_FILE = Table(
    "csv_poblacion",
    (
        Field("mongo_id", "string"),
        _CONTINENT_FIELD,
        Field("pais", "string", max_length=100),
        *_COST_MEASURE_FIELDS,
    ),
)
LINE_FIELDS = (*POSITION_FIELDS, Field("texto", "string"))
CSV_LINES = Table("lineas_csv", LINE_FIELDS)
JSON_LINES = Table("lineas_json", LINE_FIELDS)

# Normalized source tables.

COUNTRIES = Table(
    "paises",
    (
        Field("id_pais", "bigint"),
        Field("nombre_pais", "string", max_length=100, required=True, unique=True),
        *_ATTRIBUTE_FIELDS,
    ),
    key="id_pais",
)
_INDICATOR_KEY_FIELDS = (
    Field("id_registro", "bigint"),
    Field("id_pais", "bigint", required=True, parent=COUNTRIES),
)
AGEING = Table(
    "indicadores_envejecimiento",
    (*_INDICATOR_KEY_FIELDS, *_AGEING_MEASURE_FIELDS),
    key="id_registro",
)
COST_INDICATORS = Table(
    "indicadores_poblacion_costos",
    (*_INDICATOR_KEY_FIELDS, *_COST_MEASURE_FIELDS),
    key="id_registro",
)
SOURCE_TABLES = (COUNTRIES, AGEING, COST_INDICATORS)

# Document collections and the alias dictionary. costos_diarios is a JSON object stored as a string.

COST_DOCUMENTS = Table(
    "costos_turisticos",
    (
        *fields(doc_id="string", pais="string", poblacion="bigint"),
        *fields_of_type("string", *ATTRIBUTE_COLUMNS, "costos_diarios"),
        *_TIMESTAMP_FIELDS,
    ),
    key="doc_id",
)
BIG_MAC_DOCUMENTS = Table(
    "indice_big_mac",
    (
        *fields(doc_id="string", pais="string", precio_big_mac_usd="double"),
        *_TIMESTAMP_FIELDS,
    ),
    key="doc_id",
)
COLLECTIONS = (COST_DOCUMENTS, BIG_MAC_DOCUMENTS)
ALIASES = Table(
    "alias_paises",
    (
        Field("nombre_origen", "string"),
        Field("nombre_destino", "string", required=True),
    ),
    key="nombre_origen",
)

# Reconciled country record, before prices are rounded to cents.

RECORD_FIELDS = (
    *fields_of_type("string", *IDENTITY_COLUMNS),
    *fields(poblacion="bigint", tasa_envejecimiento=RATE_TYPE),
    *fields_of_type("double", *PRICE_COLUMNS),
)

# Star schema.

DIMENSION = Table(
    "dim_pais",
    (
        Field("id_pais", "bigint"),
        Field("nombre_pais", "string", max_length=100),
        *_ATTRIBUTE_FIELDS,
    ),
    key="id_pais",
)
FACTS = Table(
    "hechos_indicadores_pais",
    (
        Field("id_hecho", "bigint"),
        Field("id_pais", "bigint", parent=DIMENSION),
        *fields(poblacion="bigint", tasa_envejecimiento=RATE_TYPE),
        *fields_of_type(MONEY_TYPE, *PRICE_COLUMNS),
    ),
    key="id_hecho",
)
STAR_TABLES = (DIMENSION, FACTS)
