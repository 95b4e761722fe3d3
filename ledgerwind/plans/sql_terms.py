"""DuckDB expressions shared by the ``sql`` modules."""


def null_if_missing_sql(expr: str) -> str:
    """Replace empty strings and missing-value placeholders with null."""
    return f"CASE WHEN {expr} NOT IN ('', 'NaN', 'NA', 'N/A', 'null') THEN {expr} END"


def null_if_nan(expr: str) -> str:
    """Replace NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def try_parse_finite(expr: str) -> str:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    parsed = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    decimal_pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return f"CASE WHEN regexp_full_match({expr}, {decimal_pattern}) AND isfinite({parsed}) THEN {parsed} END"


def try_parse_bigint(expr: str) -> str:
    """Parse a string as a 64-bit integer, returning null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+ *') THEN TRY_CAST({expr} AS BIGINT) END"


def round_to_cents(expr: str, precision: int) -> str:
    """Round a double's decimal representation half up to two places, returning null on overflow."""
    return f"TRY_CAST(round(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL({precision},2))"


def truncate_to_int(expr: str) -> str:
    """Truncate a double to a 32-bit integer, returning null on overflow."""
    return f"TRY_CAST(trunc({expr}) AS INTEGER)"


def try_parse_timestamp(expr: str) -> str:
    """Parse a timestamp strictly as ``yyyy-MM-dd HH:mm:ss``, returning null if it is invalid."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN year({parsed}) > 0 AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed} END"


def to_utc_date(expr: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({expr})) AS DATE)"


def trim_initcap(expr: str) -> str:
    """Trim leading and trailing spaces and capitalise each space-separated word."""
    words = f"string_split(trim({expr}, ' '), ' ')"
    return (
        f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], ' ')"
    )


def json_object(expr: str) -> str:
    """Parse a string as a JSON object, returning null for anything else."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({expr} AS JSON) END"


def json_field(document: str, path: str, sql_type: str) -> str:
    """Extract a field as ``VARCHAR``, ``DOUBLE``, ``BIGINT`` or ``INTEGER``, returning null on a type mismatch."""
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }.get(sql_type, "'BIGINT', 'UBIGINT'")
    value = f"TRY_CAST(json_extract_string({document}, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ({json_types}) THEN {value} END"
