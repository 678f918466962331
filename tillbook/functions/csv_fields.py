"""Strict parsing and type casting of a single CSV record.

Spark's CSV source tolerates malformed quoting, reads `""` as null and accepts many number and timestamp formats. The
loader has to reject invalid files, so records are validated against regular expressions before they are cast.
"""

from pyspark.sql.types import DataType

from tillbook.schema import COUNT, FLAG, ID, MONEY, TEXT, TIME

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# The required format for each type. The cast then validates the numeric range or calendar date.
TYPE_PATTERNS = {
    ID: r"-?\d+",
    COUNT: r"-?\d+",
    MONEY: r"-?\d+(?:\.\d+)?",
    FLAG: r"(?i:true|false)",
    TIME: r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?[+-]\d\d:[0-5]\d",
}


def split_fields(line: str) -> str:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z' THEN regexp_extract_all({line} || ',', r'({FIELD_PATTERN}),')
    END"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a field. An empty field is null unless it is quoted."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), nullif({field}, ''))"""


def cast_field(text: str, data_type: DataType, round_timestamps: bool = False) -> str:
    """Cast a field to `data_type`, or to null if it is invalid. Money is rounded to cents, half away from zero.

    Timestamps allow six fractional digits, or up to nine with `round_timestamps`, which rounds to the microsecond.
    """
    if data_type == TEXT:
        return text
    if data_type == TIME and round_timestamps:
        truncated = cast_field(
            rf"regexp_replace({text}, r'(?<=\.\d{{6}})\d{{1,3}}', '')", TIME
        )
        return rf"timestamp_micros(unix_micros({truncated}) + int({text} RLIKE r'\.\d{{6}}[5-9]'))"
    value = (
        _parse_timestamp(text)
        if data_type == TIME
        else f"try_cast({text} AS {data_type.simpleString()})"
    )
    return rf"if({text} RLIKE r'\A{TYPE_PATTERNS[data_type]}\z', {value}, NULL)"


def _parse_timestamp(text: str) -> str:
    """Parse a timestamp, applying the UTC offset manually because Spark's cast rejects offsets beyond 18 hours."""
    local_time = f"try_cast(left({text}, length({text}) - 6) || 'Z' AS TIMESTAMP)"
    offset_minutes = f"try_cast(substr({text}, -5, 2) AS INT) * 60 + try_cast(right({text}, 2) AS INT)"
    return f"timestamp_micros(unix_micros({local_time}) + ({offset_minutes}) * if(substr({text}, -6, 1) = '-', 1, -1) * 60000000L)"
