"""DuckDB SQL fragments shared by the reference queries."""

RUNTIME = "TRY_CAST(movies.RunTime AS INTEGER)"
CLEAN = f"({RUNTIME} > 0 AND movies.Budget >= 1000000)"
FAILING = f"({RUNTIME} <= 0 OR movies.Budget < 1000000)"
UNDECIDED = f"({CLEAN} IS NOT TRUE AND {FAILING} IS NOT TRUE)"
VERDICT = f"CASE WHEN {CLEAN} THEN 'clean' WHEN {FAILING} THEN 'quarantined' ELSE 'undecided' END"
ABSOLUTE_RUNTIME = "TRY_CAST(abs(movies.RunTime::HUGEINT) AS INTEGER)"

SILVER_ROWS = """
    SELECT movie_id, budget AS Budget, originallanguage AS OriginalLanguage,
           revenue AS Revenue, price AS Price, runtime AS RunTime
    FROM stored_silver"""

DELIVERIES = "(SELECT DISTINCT * FROM movie_raw)"

LATEST_DELIVERIES = """(
    SELECT * FROM movie_raw WHERE movies.Id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY movies.Id ORDER BY exported_at DESC NULLS LAST, delivery_id DESC))"""

GENRE_IDS = "coalesce(list_distinct([genre.id FOR genre IN movies.genres]), [])"


def silver_columns(budget: str = "movies.Budget", runtime: str = RUNTIME) -> str:
    return f"""
        TRY_CAST(movies.Id AS INTEGER) AS movie_id, {budget} AS Budget, movies.OriginalLanguage,
        movies.Revenue, movies.Price, {runtime} AS RunTime"""


def repaired_columns(floor: int = 1000000) -> str:
    return silver_columns(f"{floor}::DOUBLE", ABSOLUTE_RUNTIME)


def records_with_status(status: str) -> str:
    return f"(SELECT DISTINCT movies FROM stored_bronze WHERE status = '{status}')"


def loaded_and_repaired(bronze_table: str) -> str:
    """Build a query for the silver rows produced by one load and repair of a bronze table."""
    records = f"""(
        SELECT movies, bool_or(status = 'new') AS is_new, bool_or(status = 'quarantined') AS is_held
        FROM {bronze_table} GROUP BY movies)"""
    return f"""
        SELECT {silver_columns()} FROM {records} WHERE is_new AND {CLEAN}
        UNION ALL
        SELECT {repaired_columns()} FROM {records}
        WHERE (is_new AND {CLEAN}) IS NOT TRUE AND (is_held OR is_new AND {FAILING})"""


def utc_date(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))::DATE"
