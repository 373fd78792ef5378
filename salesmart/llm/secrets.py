"""Credentials in texts, found by their form and by what stands near them.

Some credentials are certain from their form alone: assignments to names such
as `password`, access key ids and long hexadecimal strings.  Other parts are
weak: a bare 40-character string, an account name or an address with a
scheme may be harmless.  Such parts are reported only where complementary
parts lie within the same scope: a bare string near an identifier, an account
name near a secret, an address near both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.staging import read_table

QUOTED = r"""["']?\x20*[:=]\x20*["']?"""
# In order of precedence where spans start together.
CERTAIN = {
    "assign": r"(?i)(password|passwd|secret|token|api_?key)" + QUOTED + r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
WEAK = {
    "bare": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "account": r"(?i)\b(?:user(?:name)?|login|account|client_?id)" + QUOTED + r"[A-Za-z0-9@._-]{3,}",
    "endpoint": r"""(?i)\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""",
}
KINDS = [*CERTAIN, *WEAK]
SHORTEST_ASSIGNED = 6
SCOPE = 400
SPAN = "array<struct<start:int,kind:int,end:int>>"
NOTHING = "array()"


def pattern_spans(text: Column, kind: str, pattern: str) -> Column:
    """Spans of a pattern's matches in code points, as (start, kind, end).

    The texts between the matches give their positions: match i starts after
    the first i texts between and the first i matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    nothing = F.struct(F.lit(0).alias("at"), F.expr(NOTHING).cast(SPAN).alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda f, b: F.struct(f.alias("found"), b.alias("between")))
    spans = F.aggregate(pairs, nothing, add, lambda done: done["spans"])
    if kind == "assign":
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
        marked = F.zip_with(spans, values, lambda span, value: F.when(F.length(value) >= SHORTEST_ASSIGNED, span))
        spans = F.filter(marked, lambda span: span.isNotNull())
    return F.when(text.rlike(pattern), spans).otherwise(F.expr(NOTHING).cast(SPAN))


def _near(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] <= span["end"] + SCOPE) & (other["end"] + SCOPE >= span["start"]))


def with_secret_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """`documents` with `secret_spans`: all spans as (start, kind, end), in order of start and kind.

    Positions count code points from 0, ends excluded; `kind` is an index
    into `KINDS`.  NULL and empty texts have no spans.  Rows are handled one
    by one, so repeated ones are no matter.  A column named `secret_spans` is
    replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    patterns = CERTAIN | WEAK
    found = documents.withColumn(
        "_found", F.struct(*[pattern_spans(body, kind, pattern).alias(kind) for kind, pattern in patterns.items()])
    )
    part = {kind: F.col(f"_found.{kind}") for kind in KINDS}
    secrets = F.concat(part["assign"], part["hex"], part["bare"])
    identifiers = F.concat(part["access"], part["account"])
    linked = [
        F.filter(part["bare"], lambda span: _near(span, identifiers)),
        F.filter(part["account"], lambda span: _near(span, secrets)),
        F.filter(part["endpoint"], lambda span: _near(span, secrets) & _near(span, identifiers)),
    ]
    spans = F.array_sort(F.concat(*[part[kind] for kind in CERTAIN], *linked))
    return found.withColumn("secret_spans", spans).drop("_found")


def spell_spans(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def mask_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """`documents` with every found span of `text` replaced by `mask`; spans that overlap are masked as one."""
    found = with_secret_spans(documents, text)
    body = F.col(text)
    begin = F.struct(F.lit(0).alias("at"), F.expr(NOTHING).cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        between = body.substr(done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(between, F.lit(mask))))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.coalesce(parts, done["parts"]).alias("parts")
        )

    masked = F.aggregate(
        F.col("secret_spans"),
        begin,
        add,
        lambda done: F.concat(F.array_join(done["parts"], ""), body.substr(done["at"] + 1, F.length(body))),
    )
    return found.withColumn(text, F.when(F.size("secret_spans") > 0, masked).otherwise(body)).drop("secret_spans")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = with_secret_spans(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")
    certain = F.filter(spans, lambda span: span["kind"] < len(CERTAIN))
    count = lambda kind: F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(spell_spans(certain), 256).alias("base_sha256"),
        spell_spans(spans).alias("spans"),
    )
