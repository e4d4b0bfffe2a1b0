"""The movie record schema, zone table columns and related constants."""

from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

GENRE_SCHEMA = StructType().add("id", LongType()).add("name", StringType())

RECORD_SCHEMA = (
    StructType()
    .add("Id", LongType())
    .add("Title", StringType())
    .add("Overview", StringType())
    .add("ReleaseDate", StringType())
    .add("RunTime", LongType())
    .add("Budget", DoubleType())
    .add("Revenue", DoubleType())
    .add("Price", DoubleType())
    .add("OriginalLanguage", StringType())
    .add("BackdropUrl", StringType())
    .add("CreatedBy", StringType())
    .add("genres", ArrayType(GENRE_SCHEMA))
)

INTEGER_FIELDS = ("Id", "RunTime")
MONEY_FIELDS = ("Budget", "Revenue", "Price")
MEASURES = ("RunTime", *MONEY_FIELDS)

BRONZE_COLUMNS = ("movies", "datasource", "ingesttime", "status", "ingestdate")
SILVER_COLUMNS = (
    "movie_id",
    "Budget",
    "OriginalLanguage",
    "Revenue",
    "Price",
    "RunTime",
)

# Load statuses of a bronze row.
NEW = "new"
LOADED = "loaded"
QUARANTINED = "quarantined"

# The substring required in a landing file's name, the data source assigned to its records,
# and the minimum budget that passes the quality rule.
FILE_MARKER = "movie_"
DATASOURCE = "local_json_files"
BUDGET_FLOOR = 1_000_000
