"""Credentials in texts, told from widely copied examples by who owns them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.session import save_table

# kind, pattern, group that holds the credential, least length of that group
DETECTORS = (
    (
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
LIVE = "live"
EXAMPLE_OWNERS = 3
LIVE_CHARACTERS = 8


def _spans(text: Column, place: int, pattern: str, group: int, least: int) -> Column:
    """All leftmost, non-overlapping matches: (start, kind, end, from, digest), in code points.

    Positions follow from the lengths of the matches and of the text between them. The digest
    is that of the credential, which begins at `from` and ends with the match.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    none = F.expr(
        "named_struct('at', 0, 'found', cast(array() as "
        "array<struct<start:int,kind:int,end:int,from:int,digest:string,varied:boolean>>))"
    )

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        secret = F.regexp_extract(pair["match"], pattern, group)
        span = F.struct(
            start.alias("start"),
            F.lit(place).alias("kind"),
            end.alias("end"),
            (end - F.length(secret)).alias("from"),
            F.sha2(secret, 256).alias("digest"),
            (F.size(F.array_distinct(F.split(secret, ""))) >= LIVE_CHARACTERS).alias("varied"),
        )
        found = F.when(F.length(secret) >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    pairs = F.zip_with(
        F.slice(between, 1, F.size(matches)), matches, lambda gap, m: F.struct(gap.alias("gap"), m.alias("match"))
    )
    found = F.aggregate(pairs, none, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(none["found"])


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source"
) -> DataFrame:
    """One row per document: `id_col`, spans, live.

    spans lists the detectors' matches as (start, kind, end, ...), ordered by start and then by
    detector. live lists, in the same form, the credentials among them that look like working
    ones: varied characters, and seen with fewer than `EXAMPLE_OWNERS` owners in the whole
    corpus. Examples from documentation are copied by many owners and are left out. Only
    digests of credentials are kept between the steps. Null texts have no match; a null owner
    counts as one owner. Ids must be unique and not null; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*[_spans(text, place, *d[1:]) for place, d in enumerate(DETECTORS)])
    scanned = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.array_sort(found).alias("spans"),
    )
    scanned = save_table(scanned, "secret-spans")
    candidates = scanned.where(F.size("spans") > 0).select("id", "owner", F.explode("spans").alias("span"))
    owners = candidates.where("span.varied").select("span.digest", "owner").distinct()
    specific = owners.groupBy("digest").agg(F.count(F.lit(1)).alias("owners")).where(F.col("owners") < EXAMPLE_OWNERS)
    live = candidates.join(specific, candidates["span.digest"] == specific["digest"])
    place = F.struct(F.col("span.from").alias("start"), F.lit(len(DETECTORS)).alias("kind"), F.col("span.end"))
    live = live.groupBy("id").agg(F.array_sort(F.collect_set(place)).alias("live"))
    return scanned.select("id", "spans").join(live, "id", "left").select(
        F.col("id").alias(id_col), "spans", F.coalesce("live", F.expr("array()")).alias("live")
    )
