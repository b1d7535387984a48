"""Finding credentials in text, and telling live ones from examples by who else has them.

A real credential belongs to one owner, even if it leaks into many of that owner's repositories.
A value from a manual or a tutorial turns up under many unrelated owners. All steps are built-in
expressions, and only hashes of the values are shuffled or stored.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    explode,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from axlehouse.llm.corpus import KEY, select_keyed_text, clean_text, join_results
from axlehouse.llm.expressions import let
from axlehouse.operators.joins import lookup_join
from axlehouse.storage import materialize


@dataclass(frozen=True)
class SecretKind:
    """A kind of secret. A match counts if its ``value_group`` is long enough and has the shape."""

    name: str
    pattern: str
    min_length: int
    value_group: int = 0
    shape: str = ""


# Matches of these kinds are always reported.
BASE_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        value_group=2,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{14,}", min_length=18),
    SecretKind("hex", r"[0-9a-f]{16,}", min_length=16),
)
# Any long run that mixes capitals, small letters and scattered digits. Form alone proves little
# here, so it is reported only where ownership makes it look live.
OPAQUE = SecretKind(
    "opaque",
    r"(?<![A-Za-z0-9_+-])[A-Za-z0-9_+-]{24,}",
    min_length=24,
    shape=r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9][A-Za-z]+[0-9])",
)
KINDS = (*BASE_KINDS, OPAQUE)

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Ownership:
    """Whose a document is, and how far a value must have spread to count as an example.

    ``owner`` and ``repository`` name columns; a repository's name need be unique only within its
    owner. All null owners count as one owner, and likewise an owner's null repositories.
    """

    owner: str
    repository: str
    example_owners: int = 5
    example_repositories: int = 10


def scan_secrets(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Give each row ``doc_id``, its key and ``spans``, in order of start and then of ``KINDS``.

    A span has ``kind``; ``start``, ``value_start`` and ``end`` in code points from 0, end
    exclusive; the value's SHA-256 as ``secret``; how many ``repositories`` and ``owners`` hold it;
    and a ``status``. That is ``example`` for a widely copied value, ``live`` for one with a single
    owner, and ``shared`` in between.

    Null and empty texts have no spans, and long ones are searched in full. Every row is returned,
    whether its id is null or repeated; copies within a repository count once. No rows give no
    rows, and other columns are ignored.
    """
    holder = {"owner": ownership.owner, "repository": ownership.repository}
    rows = select_keyed_text(
        docs, *(col(holder[name]).cast("string").alias(name) for name in holder)
    )
    matches = concat(*(_find_matches(rank, kind) for rank, kind in enumerate(KINDS)))
    scanned = materialize(
        rows.withColumn("matches", matches).drop("text"), "secret-matches"
    )

    spans = lookup_join(
        _locate_matches(scanned), ownership_frequency(scanned, ownership), ["secret"]
    )
    span = struct(
        "start",
        "rank",
        "kind",
        "value_start",
        "end",
        "secret",
        "repositories",
        "owners",
        "status",
    )
    earlier = Window.partitionBy(KEY).orderBy("start", "rank")
    covered_to = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    adds_something = (col("status") == "live") & (col("end") > col("covered_to"))
    per_document = (
        spans.withColumn("covered_to", coalesce(covered_to, lit(0)))
        .filter((col("kind") != OPAQUE.name) | adds_something)
        .groupBy(KEY)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    return lookup_join(
        scanned.select("doc_id", *KEY), per_document, KEY, "left"
    ).select("doc_id", *KEY, coalesce("spans", array()).alias("spans"))


def redact_secrets(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Replace every value that :func:`scan_secrets` does not call an example by ``PLACEHOLDER``.

    Overlapping values become one placeholder. All rows and columns stay, a null text stays null,
    and ``n_chars``, if there is such a column, follows a changed text.
    """
    values = expr("filter(spans, span -> span.status <> 'example')")
    cuts = (
        scan_secrets(docs, ownership)
        .select(*KEY, values.alias("values"))
        .filter("size(values) > 0")
        .select(
            *KEY,
            sort_array("values.value_start").alias("starts"),
            sort_array("values.end").alias("ends"),
        )
        .distinct()
    )
    document = col("document").withField(
        "text", _redact_text(clean_text("document.text"))
    )
    if "n_chars" in docs.columns:
        n_chars = docs.schema["n_chars"].dataType
        document = let(
            document,
            lambda row: row.withField("n_chars", F.length(row.text).cast(n_chars)),
        )
    return (
        join_results(docs, cuts, "left")
        .select(
            when(isnull("starts"), col("document")).otherwise(document).alias("row")
        )
        .select(inline(array("row")))
    )


def ownership_frequency(scanned: DataFrame, ownership: Ownership) -> DataFrame:
    """Count each secret's repositories and owners, one level at a time so that no key is hot."""
    spread = (col("owners") >= ownership.example_owners) & (
        col("repositories") >= ownership.example_repositories
    )
    status = (
        when(spread, "example").when(col("owners") == 1, "live").otherwise("shared")
    )
    return (
        scanned.select(explode("matches.secret").alias("secret"), "owner", "repository")
        .filter("secret IS NOT NULL")
        .distinct()
        .groupBy("secret", "owner")
        .count()
        .groupBy("secret")
        .agg(F.sum("count").alias("repositories"), count("*").alias("owners"))
        .withColumn("status", status)
    )


def _find_matches(rank: int, kind: SecretKind) -> Column:
    """A kind's matches in ``text``, each with how far it ends after the one before.

    No built-in returns all positions, but the pieces between the matches give them. A match that
    does not count is kept with a null ``secret``, since it takes up room.
    """

    def described(match: Column, before: Column) -> Column:
        value = regexp_extract(match, kind.pattern, kind.value_group)
        counts = (F.length(value) >= kind.min_length) & value.rlike(kind.shape)
        return struct(
            lit(rank).alias("rank"),
            (F.length(before) + F.length(match)).alias("advance"),
            F.length(match).alias("length"),
            F.length(value).alias("value_length"),
            when(counts, sha2(value, 256)).alias("secret"),
        )

    def all_described(found: Column) -> Column:
        between = when(size(found) > 0, split("text", kind.pattern)).otherwise(found)
        return zip_with(found, F.slice(between, 1, size(found)), described)

    return let(regexp_extract_all("text", lit(kind.pattern), 0), all_described)


def _locate_matches(scanned: DataFrame) -> DataFrame:
    so_far = (
        Window.partitionBy(*KEY, "rank")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        scanned.filter("size(matches) > 0")
        .select(*KEY, "matches")
        .distinct()
        .select(*KEY, posexplode("matches"))
        .select(*KEY, "pos", "col.*")
        .withColumn("end", F.sum("advance").over(so_far))
        .filter("secret IS NOT NULL")
        .select(
            *KEY,
            "rank",
            lit([kind.name for kind in KINDS])[col("rank")].alias("kind"),
            expr("end - length AS start"),
            expr("end - value_length AS value_start"),
            "end",
            "secret",
        )
    )


def _redact_text(text: Column) -> Column:
    """With starts and ends sorted apart, what stays lies between an end and the next start.

    The text is cut in UTF-32, where a position is found without counting from the beginning.
    """
    lows = array_prepend("ends", lit(0).cast("long"))
    highs = array_append("starts", (F.length(text) + 1).cast("long"))
    gaps = F.filter(
        zip_with(
            lows, highs, lambda low, high: struct(low.alias("low"), high.alias("high"))
        ),
        lambda gap, place: (place == 0) | (gap.low < gap.high),
    )

    def pieces(wide: Column) -> Column:
        def piece(gap: Column) -> Column:
            start = (4 * gap.low + 1).cast("int")
            length = (4 * (gap.high - gap.low)).cast("int")
            # A leading mark is consumed by the decoder, which would else take one from the text.
            marked = concat(lit(codecs.BOM_UTF32_BE), substring(wide, start, length))
            return decode(marked, "UTF-32")

        return transform(gaps, piece)

    return array_join(let(encode(text, "UTF-32"), pieces), PLACEHOLDER)
