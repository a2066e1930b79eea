"""Find and redact credentials, using a trigram index to prefilter the texts each rule runs on.

Implemented entirely with native Spark expressions.
"""

from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.corpus import text_or_empty
from postloom.llm.trigrams import (
    MATCH_ALL,
    find_candidates,
    id_bit,
    id_block,
    build_trigram_index,
    build_trigram_query,
)
from postloom.operators.joins import lookup_join
from postloom.storage import materialize

REDACTED = "[REDACTED]"


class SecretRule(NamedTuple):
    """A rule that flags capture `group` of `pattern` if it has at least `min_length` characters.

    The pattern is a Java regular expression that must not match the empty string. The group must be
    the whole match or a suffix of it. The reported span covers that group, or the entire match if
    `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The published formats of some widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]+:([^\s/@\[\]]+)(?=@)", group=1),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id` and the secret `spans` for each row, including duplicates.

    Each span has `start` and `end` (exclusive) in code points, the `rule` index and its `kind`. It
    covers only the secret value, unless the rule sets `whole_match` to include the preceding name.
    Each rule finds its leftmost non-overlapping matches in a text of any length. Spans are sorted by
    start, then by rule, and null or empty texts have none. Pass `index` to reuse a stored result of
    `build_trigram_index`.
    """
    return _scan_documents(docs, rules, index).select("row.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Replace each run of overlapping or adjacent secret spans in `text` with one `REDACTED`.

    `n_chars`, if present, is recomputed for redacted texts. All rows and other columns are preserved.
    """
    has_secrets = F.size("spans") > 0
    scanned = _scan_documents(docs, rules, None).withColumn(
        "redacted", F.when(has_secrets, _redact_text())
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return scanned.select(F.inline(F.array(row)))


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input `row` as a struct, along with its `text` and secret `spans`."""
    doc_id = F.col("doc_id")
    df = docs.select(F.struct("*"), text_or_empty(), id_block(doc_id), id_bit(doc_id))
    df = df.toDF("row", "text", "block", "bit")
    queries = {
        f"rule_{rule_idx}": build_trigram_query(rule.pattern)
        for rule_idx, rule in enumerate(rules)
    }
    selective_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    if selective_queries:
        index = build_trigram_index(docs) if index is None else index
        bitmaps = materialize(find_candidates(index, selective_queries))
        df = df.withColumn("spread", F.xxhash64("text"))
        df = lookup_join(df, bitmaps, ["block"], salt_by="spread")
    spans = []
    for rule_idx, (name, rule) in enumerate(zip(queries, rules)):
        has_match = F.col("text").rlike(rule.pattern)
        if name in selective_queries:
            has_match = (
                F.coalesce(name, F.lit(0)).bitwiseAND(F.col("bit")) != 0
            ) & has_match
        spans.append(
            F.when(has_match, _match_spans(rule_idx, rule)).otherwise(F.array())
        )
    return df.select("row", "text", F.sort_array(F.concat(*spans)).alias("spans"))


def _match_spans(rule_idx: int, rule: SecretRule) -> Column:
    """Compute a rule's spans from match and gap lengths, as Spark does not return match offsets."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    match_lengths = get_lengths(F.regexp_extract_all("text", F.lit(rule.pattern), 0))
    group_lengths = get_lengths(
        F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
    )
    ends = _prefix_scan(
        F.zip_with(get_lengths(F.split("text", rule.pattern)), match_lengths, add), add
    )
    # The segment after the last match produces an all-null entry, which the filter drops.
    matches = F.arrays_zip(
        ends.alias("end"), group_lengths.alias("length"), match_lengths.alias("whole")
    )
    length_field = "whole" if rule.whole_match else "length"
    return F.transform(
        F.filter(matches, lambda match: match["length"] >= rule.min_length),
        lambda match: F.struct(
            (match["end"] - match[length_field]).alias("start"),
            F.lit(rule_idx).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            match["end"].alias("end"),
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative values, doubling the stride each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(value: Column, idx: Column) -> Column:
            return combine(value, F.coalesce(F.get(acc, idx - stride), F.lit(0)))

        return F.when(
            stride < F.size(acc), F.transform(acc, combine_with_previous)
        ).otherwise(acc)

    strides = F.expr("transform(sequence(0, 30), power -> shiftleft(1, power))")
    return F.aggregate(strides, values.cast("array<int>"), scan_step)


def _redact_text() -> Column:
    """Join the gaps between merged `spans` with `REDACTED`, slicing `text` as fixed-width UTF-32."""
    ends = F.array_prepend(_prefix_scan(F.col("spans.end"), F.greatest), 0)
    starts = F.array_append("spans.start", F.length("text"))
    gaps = F.filter(
        F.arrays_zip(ends.alias("from"), starts.alias("to")),
        lambda gap, idx: (gap["from"] < gap["to"])
        | (idx == 0)
        | (idx == F.size("spans")),
    )

    def extract_gaps(utf32_text: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            gap_bytes = F.substring(
                utf32_text, 4 * gap["from"] + 1, 4 * (gap["to"] - gap["from"])
            )
            # Prepend a byte order mark for the decoder to consume, so one in the text is preserved.
            return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), gap_bytes), "UTF-32")

        return F.transform(gaps, decode_gap)

    return F.array_join(
        F.transform(F.array(F.encode("text", "UTF-32")), extract_gaps)[0], REDACTED
    )
