"""Secrets in texts: recognisable ones, and parts that only mean something together.

Password assignments, access identifiers and long hexadecimal strings are reported wherever they
stand. A bare key or an endpoint is weak evidence: it is reported only if the parts that
complete a credential stand close by; an assigned secret is such a part too. All of it is
DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import folded, saved, unfolded

#: Kind, pattern, the group whose length counts, and that length at least. Spans that start together stand in this order.
STRONG = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
WEAK = (
    ("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", 0, 10),
)
KINDS = [kind for kind, *_ in STRONG + WEAK]
#: Assignments that can be the secret part of a credential: those of anything but an access identifier.
_ASSIGNED = ("assigned", STRONG[0][1].replace("([A-Za-z0-9+/_.=-]+)", "(?![A-Za-z0-9+/_.=-]*AKIA[A-Z0-9]{12})([A-Za-z0-9+/_.=-]+)"), *STRONG[0][2:])
_SPAN = "array<struct<start: long, rank: int, end: long>>"
#: Characters a block of a text that is redacted.
_BLOCK = 4096


def find_secrets(docs: DataFrame, scope: int = 400) -> DataFrame:
    """(row, doc_id, strong, linked) for every row of ``docs`` (doc_id: long, text).

    ``strong`` and ``linked`` are arrays of (start, rank, end), sorted, with places in code points, the
    end exclusive, and rank the place of the kind in ``KINDS``. ``linked`` has the bare keys that start
    within ``scope`` characters of an access identifier, and the endpoints that are that close to an access
    identifier and to a bare key or an assigned secret.
    ``row`` identifies a document's id and text; repeated rows each get a row. Null and empty texts
    hold no secrets.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", text.alias("text"))
    found = docs.select("row", "doc_id", F.concat(*(_spans(rank, *rule) for rank, rule in enumerate(STRONG))).alias("strong"), F.when(F.col("text").contains("AKIA"), F.concat(*(_spans(len(STRONG) + rank, *rule) for rank, rule in enumerate((*WEAK, _ASSIGNED))))).alias("weak"))
    found = saved(found.withColumn("strong", F.array_sort("strong")), "secrets")

    access, key, endpoint = (KINDS.index(k) for k in ("access", "key", "endpoint"))
    assigned = len(KINDS)
    parts = found.where("size(weak) > 0").select("row", F.explode(F.concat(F.expr(f"filter(strong, s -> s.rank = {access})"), "weak")).alias("part")).select("row", "part.*").distinct()
    # A part's neighbours lie in its own stretch of the text or the next on either side; the ends of each stretch tell how near.
    parts = parts.withColumn("stretch", F.expr(f"start div {scope}"))
    near = parts.where(F.col("rank") != endpoint).withColumn("rank", F.when(F.col("rank") == assigned, key).otherwise(F.col("rank"))).groupBy("row", "stretch").pivot("rank", [access, key]).agg(F.min("start").alias("low"), F.max("start").alias("high"))
    pairs = parts.where(F.col("rank").isin(key, endpoint)).withColumn("stretch", F.explode(F.expr("array(stretch - 1, stretch, stretch + 1)"))).join(near, ["row", "stretch"])
    close = lambda kind: F.coalesce(F.max(F.expr(f"abs(`{kind}_low` - start) <= {scope} or abs(`{kind}_high` - start) <= {scope}")), F.lit(False))
    linked = pairs.groupBy("row", "start", "rank", "end").agg(close(access).alias("access"), close(key).alias("key")).where("access and key")
    linked = linked.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end"))).alias("linked"))
    return found.join(linked, "row", "left").select("row", "doc_id", "strong", F.coalesce("linked", F.expr(f"cast(array() as {_SPAN})")).alias("linked"))


def _spans(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Where the pattern matches, left to right. What stands between matches gives their places."""
    rule = F.lit(pattern)
    between, whole, part = F.split("text", pattern, -1), F.regexp_extract_all("text", rule, F.lit(0)), F.regexp_extract_all("text", rule, F.lit(group))
    pieces = F.arrays_zip(between.alias("between"), whole.alias("whole"), part.alias("part"))

    def step(upto: Column, piece: Column) -> tuple[Column, Column]:
        start = upto + F.length(piece["between"])
        end = start + F.coalesce(F.length(piece["whole"]), F.lit(0))
        return end, F.when(F.length(piece["part"]) >= least, F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))

    return F.when(F.col("text").rlike(pattern), _along(pieces, step, "struct<start: long, rank: int, end: long>")).otherwise(F.expr(f"cast(array() as {_SPAN})"))


def _along(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str, group: int = 256) -> Column:
    """What ``step`` makes of the place reached in a text and each item in turn: the next place, and an output of type ``kind`` or null.

    An array is copied whenever it grows, so outputs are gathered in groups. A text full of matches takes time in proportion.
    """
    none = F.expr(f"cast(array() as array<{kind}>)").alias("found")

    def add(done: Column, item: Column) -> Column:
        upto, out = step(done["upto"], item)
        return F.struct(upto.alias("upto"), F.when(out.isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(out))).alias("found"))

    groups = _once(items, lambda all: F.transform(F.sequence(F.lit(0), ((F.size(all) - 1) / group).cast("int")), lambda g: F.slice(all, g * group + 1, F.lit(group))))
    begun = F.array(F.struct(F.lit(0).cast("long").alias("upto"), none))
    more = lambda done, some: F.concat(done, F.array(F.aggregate(some, F.struct(F.element_at(done, -1)["upto"].alias("upto"), none), add)))
    return F.aggregate(groups, begun, more, lambda done: F.flatten(F.transform(done, lambda d: d["found"])))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def written(spans: Column | str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` (doc_id: long, text, and any others) with ``mark`` in place of each secret; spans that overlap get one."""
    spans = find_secrets(docs).select("row", F.array_sort(F.concat("strong", "linked")).alias("spans")).where("size(spans) > 0").dropDuplicates(["row"])
    # The text between secrets is cut from blocks, as finding a place in a text means reading all before it.
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first, last = (F.floor(place / _BLOCK).cast("int") for place in (start, end))
        return F.array_join(F.slice(blocks, first + 1, last - first + 1), "").substr((start - first * _BLOCK + 1).cast("int"), (end - start).cast("int"))

    between = _along(F.col("spans"), lambda upto, span: (F.greatest(upto, span["end"]), F.when(span["start"] >= upto, F.struct(upto.alias("start"), span["start"].alias("end")))), "struct<start: long, end: long>")
    last = F.array_max(F.transform("spans", lambda s: s["end"]))
    pieces = lambda blocks: F.concat(F.transform(between, lambda p: cut(blocks, p["start"], p["end"])), F.array(cut(blocks, last, F.length("text"))))
    keyed = folded(docs).join(spans, "row", "left")
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(_once(blocks, pieces), mark))
    return unfolded(keyed.withColumn("text", clean), docs.columns)
