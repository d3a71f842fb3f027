"""CSV field splitting, type inference and casting."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DoubleType, IntegralType

# Null markers commonly written by export tools.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Field types from narrowest to widest; each can represent the values of those before it.
FIELD_TYPES = ("empty", "integer", "double", "string")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A[+-]?\d{1,18}\z"
_DECIMAL = r"\A([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"
_BIGINT_DIGITS = 19


def split_fields(line: str) -> Column:
    """Split a CSV line into unquoted fields; return null if its quoting is malformed.

    ``from_csv`` is unsuitable: it requires one schema for all lines and tolerates malformed quotes.
    """
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return expr(f"""CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE r'{_LINE}' THEN transform(
                regexp_extract_all({line} || ',', r'({_FIELD}),'),
                field -> IF(startswith(field, '"'), {unquoted}, field))
        END""")


def infer_field_type(field: str) -> Column:
    """Return the index in ``FIELD_TYPES`` of the narrowest type that can represent a field."""
    return expr(f"""CASE
            WHEN {field} IN {MISSING_TOKENS} THEN 0
            WHEN {field} RLIKE r'{_INTEGER}' THEN 1
            WHEN {field} RLIKE r'{_DECIMAL}' THEN 2
            ELSE 3
        END""")


def cast_field(field: str, data_type: DataType) -> Column:
    """Cast a field to ``data_type``; return null if it is missing, invalid or out of range.

    Doubles must be finite, and integral types accept only whole numbers.
    """
    if isinstance(data_type, DoubleType):
        double_sql = (
            f"try_cast(IF({field} RLIKE r'{_DECIMAL}', {field}, NULL) AS double)"
        )
        # Unlike IF, nullif lets Spark parse the field only once.
        return expr(
            f"nullif(nullif({double_sql}, double('Infinity')), double('-Infinity'))"
        )
    if isinstance(data_type, IntegralType):
        value_sql = _normalize_integer_sql(field)
    else:
        value_sql = f"IF({field} IN {MISSING_TOKENS}, NULL, {field})"
    return expr(f"try_cast({value_sql} AS {data_type.simpleString()})")


def _normalize_integer_sql(field: str) -> str:
    """Build SQL that normalizes ``512.0`` or ``5.12e+02`` to ``512``.

    Uses string operations because casting to double would lose precision on large keys.
    """
    sign, int_part, fraction, exponent = (
        f"regexp_extract({field}, r'{_DECIMAL}', {group})" for group in range(1, 5)
    )
    digits = f"trim(LEADING '0' FROM {int_part} || {fraction})"
    power = f"double(IF({exponent} = '', '0', {exponent}))"
    width = f"(length({digits}) - length({fraction}) + {power})"
    return f"""CASE
        WHEN {field} RLIKE r'{_INTEGER}' THEN {field}
        WHEN {field} NOT RLIKE r'{_DECIMAL}' THEN NULL
        WHEN {digits} = '' THEN '0'
        WHEN {width} BETWEEN length(trim(TRAILING '0' FROM {digits})) AND {_BIGINT_DIGITS}
        THEN {sign} || rpad({digits}, int({width}), '0')
    END"""
