"""Parsers that convert CSV and JSON lines into typed rows.

Parsing never drops a line or fails the job. Invalid lines are returned with the reject struct
populated, so they are quarantined when written to a table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType, DateType, NumericType, StructType

from axlehouse.functions.conversion import try_convert_sql
from axlehouse.functions.documents import (
    IS_WELL_FORMED,
    is_too_deep,
    with_parsed_json,
    truncate_to_limits,
)
from axlehouse.functions.sql_text import literal, quoted
from axlehouse.operators.joins import lookup_join
from axlehouse.operators.sequences import LINE_SLICE_EXPR, with_next, with_position
from axlehouse.schemas import REJECT_COLUMN, STAGE_LINE_SCHEMA
from axlehouse.storage import checkpoint_dataframe

# Reason code for headers and blank lines, which are neither loaded nor counted as rejects.
NOT_A_RECORD = "not_a_record"

# Only a line with an odd number of quotes can start or end a multiline record. A stage that has
# scanned for such lines adds MAYBE_ODD_QUOTES_COLUMN, which is false where it found none.
HAS_ODD_QUOTES = (
    "(octet_length(line_text) - octet_length(replace(line_text, chr(34)))) % 2 = 1"
)
MAYBE_ODD_QUOTES_COLUMN = "_may_be_odd"

_IS_BLANK = "line_text RLIKE " + literal(r"(?U)\A\s*+\z")
_RECORD = "if(endswith(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text)"
_LINE_KEY = ["file_path", "line_no"]
_LINE_METADATA_COLUMNS = [
    name for name in STAGE_LINE_SCHEMA.names if name != "line_text"
]


@dataclass(frozen=True)
class CsvDialect:
    """CSV parsing options. The defaults describe the strict format that loads expect."""

    # Candidate delimiters. Each line uses the first that splits it into the expected field count.
    separators: str = ","
    # Whether to accept yyyy/MM/dd dates and numbers with thousands separators, such as 12,480.
    slashed_dates: bool = False
    grouped_digits: bool = False

    def standardised(self, field_sql: str, data_type: DataType) -> str:
        """Return SQL that normalises ``field_sql`` to the strict format for ``data_type``."""
        if self.slashed_dates and isinstance(data_type, DateType):
            pattern = r"\A\d{4}/\d\d/\d\d\z"
            normalised_sql = f"replace({field_sql}, '/', '-')"
        elif self.grouped_digits and isinstance(data_type, NumericType):
            pattern = r"\A[+-]?\d{1,3}(,\d{3})++(\.\d*)?\z"
            normalised_sql = f"replace({field_sql}, ',')"
        else:
            return field_sql
        return (
            f"if({field_sql} RLIKE {literal(pattern)}, {normalised_sql}, {field_sql})"
        )


def parse_csv_lines(
    lines: DataFrame, schema: StructType, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Parse staged CSV lines, mapping fields to ``schema`` by position.

    Line 1 is the header. Fields may be double-quoted, with inner quotes escaped by doubling. An
    empty field is null, and a quoted empty field is an empty string. Malformed quoting or a wrong
    field count is rejected as ``bad_shape``, and a failed type conversion as ``bad_value``.
    Spark's CSV reader is not used because it silently repairs malformed quoting and cannot report
    which column failed.
    """
    split_columns = {
        f"_split_{index}": separator
        for index, separator in enumerate(dialect.separators)
    }
    separator_cases = " ".join(
        f"WHEN size({name}) = {len(schema)} AND array_join({name}, {literal(separator)}) = _record"
        f" THEN {name}"
        for name, separator in split_columns.items()
    )
    unquoted_fields_sql = f"""
        transform(CASE {separator_cases} END, field -> CASE
            WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
            WHEN field <> '' THEN field END)
    """
    reject_reason_sql = f"""
        CASE WHEN line_no = 1 OR {_IS_BLANK} THEN '{NOT_A_RECORD}'
             WHEN _texts IS NULL THEN 'bad_shape' END
    """
    records = (
        lines.withColumn("_record", expr(_RECORD))
        .withColumns(
            {
                name: expr(_split_fields_sql("_record", separator))
                for name, separator in split_columns.items()
            }
        )
        .withColumn("_texts", expr(unquoted_fields_sql))
    )
    field_exprs = {
        field.name: dialect.standardised(f"get(_texts, {index})", field.dataType)
        for index, field in enumerate(schema)
    }
    return convert_fields(
        records,
        schema,
        field_exprs,
        reject_reason_sql,
        "_record",
        keep=_LINE_METADATA_COLUMNS,
    )


def _split_fields_sql(record: str, separator: str = ",") -> str:
    """Return SQL to split ``record`` into fields, which round-trip only if its quoting is valid."""
    escaped_separator = rf"\x{{{ord(separator):x}}}"
    field_pattern = literal(
        f'{escaped_separator}("[^"]*+(?:""[^"]*+)*+"|[^{escaped_separator}"]*+)'
    )
    return f"""
        if(contains({record}, '"'),
           regexp_extract_all({literal(separator)} || {record}, {field_pattern}),
           split({record}, {literal(separator if separator == "," else escaped_separator)}))
    """


def join_quoted_lines(lines: DataFrame, fields: int) -> DataFrame:
    """Reassemble CSV records with line breaks in quoted fields, keeping the first line number.

    A multiline record spans from a line with an odd number of quotes to the next such line, at any
    distance. The lines are merged only if they form a valid record with ``fields`` fields.
    Otherwise the first line is left as is, to be rejected, and the last may start another record.
    """
    # If the stage has ruled out all lines, adaptive query execution skips this file scan.
    candidate_lines = (
        lines.filter(MAYBE_ODD_QUOTES_COLUMN)
        if MAYBE_ODD_QUOTES_COLUMN in lines.columns
        else lines
    )
    odd_quote_lines = checkpoint_dataframe(
        candidate_lines.filter(HAS_ODD_QUOTES).selectExpr(
            *_LINE_KEY,
            f"{_count_separators_sql('line_text || chr(34)')} AS opening",
            f"{_count_separators_sql(f'chr(34) || {_RECORD}')} AS closing",
        )
    )
    if odd_quote_lines.filter("opening IS NOT NULL").isEmpty():
        return lines
    candidate_spans = checkpoint_dataframe(
        with_next(
            odd_quote_lines,
            "file_path",
            ["line_no"],
            ["line_no", "closing"],
            expr(LINE_SLICE_EXPR),
        )
        .withColumn("commas", expr("opening + next.closing"))
        .filter(col("commas") < fields)
        .selectExpr(
            "file_path", "line_no AS first_line", "next.line_no AS last_line", "commas"
        )
    )
    # An inner line may close one quoted field and open another. Malformed ones invalidate the span.
    inner_commas_sql = f"coalesce({_count_separators_sql('chr(34) || line_text || chr(34)')}, {fields}) AS commas"
    inner_lines = lines.filter(f"contains(line_text, chr(34)) AND NOT {HAS_ODD_QUOTES}")
    valid_spans = (
        _explode_line_numbers(candidate_spans.drop("commas"))
        .join(inner_lines.selectExpr(*_LINE_KEY, inner_commas_sql), _LINE_KEY)
        .drop("line_no")
        .unionByName(candidate_spans)
        .groupBy("file_path", "first_line", "last_line")
        .agg(F.sum("commas").alias("commas"))
        .filter(col("commas") == fields - 1)
    )
    tagged_lines = lines.join(
        checkpoint_dataframe(
            _explode_line_numbers(_drop_overlapping_spans(valid_spans))
        ),
        _LINE_KEY,
        "left",
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    return (
        tagged_lines.filter("first_line IS NOT NULL")
        .groupBy("file_path", col("first_line").alias("line_no"))
        .agg(
            array_join(sorted_lines, "\n").alias("line_text"),
            F.max("arrived_at").alias("arrived_at"),
        )
        .unionByName(
            tagged_lines.filter("first_line IS NULL").select(*STAGE_LINE_SCHEMA.names)
        )
    )


def _count_separators_sql(record: str) -> str:
    """Return SQL that counts the delimiting commas in ``record``, or is null if it is malformed."""
    return f"if(array_join({_split_fields_sql(record)}, ',') = {record}, size({_split_fields_sql(record)}) - 1, NULL)"


def _explode_line_numbers(spans: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Explode each span into one row per ``line_no``, in two steps to limit array size."""
    chunk_lines_sql = f"sequence(line_no, least(line_no + {chunk_size - 1}, last_line))"
    return spans.withColumn(
        "line_no", explode(sequence("first_line", "last_line", lit(chunk_size)))
    ).withColumn("line_no", explode(expr(chunk_lines_sql)))


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep every other span in each chain of spans that share a boundary line."""
    spans = checkpoint_dataframe(
        spans.selectExpr("file_path", "first_line AS line_no", "last_line")
    )
    span_ends = spans.selectExpr("file_path", "last_line AS line_no")
    position_args = ("file_path", ["line_no"], expr(LINE_SLICE_EXPR))
    boundaries = with_position(
        spans.select(_LINE_KEY).union(span_ends).distinct(), *position_args
    )
    # Gaps and islands: within a chain, boundary position minus span position is constant.
    chained_spans = checkpoint_dataframe(
        with_position(spans, *position_args)
        .join(boundaries.withColumnRenamed("position", "bound"), _LINE_KEY)
        .withColumn("chain", expr("bound - position"))
    )
    chain_starts = chained_spans.groupBy("file_path", "chain").agg(
        F.min("position").alias("head")
    )
    return (
        lookup_join(chained_spans, chain_starts, ["file_path", "chain"])
        .filter("(position - head) % 2 = 0")
        .selectExpr("file_path", "line_no AS first_line", "last_line")
    )


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate staged JSON lines, keeping the raw text in the only column of ``schema``.

    A non-blank line that is not a single JSON value is rejected as ``bad_json``, or as
    ``too_deep`` if it is nested too deeply for Spark to validate.
    """
    (column_name,) = schema.names
    reject_reason_sql = f"""
        CASE WHEN {_IS_BLANK} THEN '{NOT_A_RECORD}'
             WHEN {IS_WELL_FORMED} THEN NULL
             WHEN {is_too_deep("line_text")} THEN 'too_deep' ELSE 'bad_json' END
    """
    parsed = with_parsed_json(lines, truncate_to_limits("line_text"))
    return convert_fields(
        parsed,
        schema,
        {column_name: "line_text"},
        reject_reason_sql,
        _RECORD,
        keep=_LINE_METADATA_COLUMNS,
    )


def convert_fields(
    df: DataFrame,
    schema: StructType,
    texts: Mapping[str, str],
    problem: str,
    record: str,
    keep: Sequence[str] = (),
    round_to_whole: bool = False,
) -> DataFrame:
    """Convert strings to ``schema`` and return them with the ``keep`` columns and reject struct.

    ``texts``, ``problem`` and ``record`` are SQL expressions over ``df`` giving each column's raw
    string, the row-level reject reason, and the record to quarantine. If there is no row-level
    reason, the row is rejected on the first column that fails conversion, if any.
    """
    raw_columns = {name: f"_text_{index}" for index, name in enumerate(schema.names)}
    conversion_exprs = [
        f"{try_convert_sql(raw_columns[field.name], field.dataType, round_to_whole)} AS {quoted(field.name)}"
        for field in schema
    ]
    failure_cases = " ".join(
        f"WHEN {raw_column} IS NOT NULL AND {quoted(name)} IS NULL THEN {literal(name)}"
        for name, raw_column in raw_columns.items()
    )
    reject_sql = """
        CASE WHEN _problem IS NOT NULL OR _failed IS NOT NULL THEN named_struct(
            'reason', coalesce(_problem, 'bad_value'), 'column_name', _failed, 'record', _record)
        END
    """
    return (
        df.selectExpr(
            *keep,
            *[
                f"{texts[name]} AS {raw_column}"
                for name, raw_column in raw_columns.items()
            ],
            f"{problem} AS _problem",
            f"{record} AS _record",
        )
        .selectExpr("*", *conversion_exprs)
        .selectExpr(
            "*",
            f"CASE WHEN _problem IS NOT NULL THEN NULL {failure_cases} END AS _failed",
        )
        .selectExpr(
            *map(quoted, schema.names), *keep, f"{reject_sql} AS {REJECT_COLUMN}"
        )
    )
