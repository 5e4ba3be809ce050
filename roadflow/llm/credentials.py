"""Secrets in texts, judged by who else holds them.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import checkpointed

#: Kinds in the order in which spans with equal starts are listed: the pattern,
#: the fewest characters of a match or of its value, and the group that is the value.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]+", 24, 0),
}
#: Long words of mixed letters and digits, such as keys that stand alone. Only
#: their owners can tell whether one is live.
LOOSE = r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}"
#: Text that a match must hold or end in; a text without any is not searched.
_HINTS = {"assign": r"(?i)(word|passwd|secret|token|key)", "access": "AKIA", "hex": "[0-9a-f]{24}",
          "loose": "[A-Za-z0-9+/_=-]{24}"}


def _matches(text: Column, kind: str, pattern: str, value: int, rank: int) -> Column:
    """Leftmost matches that don't overlap: their size and value, and how many code points lie before each."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = whole if value == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value))
    matches = F.transform(F.arrays_zip(between.alias("gap"), whole.alias("all"), values.alias("value")), lambda m, at: F.struct(
        F.lit(rank).alias("rank"), at.alias("at"), m["gap"].alias("gap"), F.length(m["all"]).alias("size"), m["value"].alias("value")))
    return F.when(text.rlike(_HINTS[kind]), F.filter(matches, lambda m: m["size"].isNotNull())).otherwise(
        F.array().cast("array<struct<rank:int,at:int,gap:int,size:int,value:string>>"))


def _spans(found: DataFrame, kinds: dict[str, tuple[str, int, int]]) -> DataFrame:
    """One row per match of sufficient length, with its place in the text.

    Places are running sums within a text, so the time for a text grows with
    its matches, not with their square. Loose words that touch another
    candidate are left out.
    """
    of_text = Window.partitionBy("row")
    names, least = F.array(*map(F.lit, kinds)), F.array(*(F.lit(rule[1]) for rule in kinds.values()))
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "rank").orderBy("at")).cast("int")
    spans = (found.select("row", "repository", "owner", F.inline("matches")).repartition("row").withColumn("end", end)
             .withColumn("start", F.col("end") - F.col("size")).where(F.length("value") >= F.get(least, F.col("rank"))))
    named = F.col("rank") < len(KINDS)
    reached = F.max(F.when(named, F.col("end"))).over(of_text.orderBy("start"))
    following = F.min(F.when(named, F.col("start"))).over(of_text.orderBy(F.desc("start")))
    touched = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return spans.withColumn("touched", touched).where(named | ~F.col("touched")).select(
        "row", "repository", "owner", F.xxhash64("value").alias("secret"),
        F.struct("start", "rank", "end", F.get(names, F.col("rank")).alias("kind"), "value").alias("span"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", widely: int = 3, everywhere: int = 100) -> DataFrame:
    """Candidate secrets of every text, and which of them look live.

    Candidates are assignments to names such as ``password``, access key ids,
    long hex strings, and loose long words of mixed letters and digits. All
    hashes of candidate values are counted over the whole corpus by distinct
    repositories and owners. A value that ``widely`` or more owners hold, or that
    lies in ``everywhere`` or more repositories, is a copied example; any other
    looks live. Loose words are reported only if they look live; the rest are
    reported either way.

    Returns one row per input row: ``id_col``, ``found`` (spans of the first
    three kinds) and ``spans`` (all reported), ordered by start, with start
    and end (exclusive) in code points, the kind and the value; ``live`` and
    ``examples``, how many spans are of each sort; ``most_repositories``, the
    widest spread of one of the row's values. A null text counts as empty. Rows
    with a null owner or repository share one nameless owner or repository.
    Repeated rows are each reported and count once. An empty table gives no row.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kinds = {**KINDS, "loose": (LOOSE, 24, 0)}
    found = checkpointed(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.concat(*(_matches(text, kind, pattern, value, rank)
                   for rank, (kind, (pattern, _, value)) in enumerate(kinds.items()))).alias("matches")))
    held = _spans(found, kinds)
    # one row per holder first, so that no task has to gather the holders of a value that is everywhere
    owners = held.select("secret", "owner").distinct().groupBy("secret").agg(F.count("*").alias("owners"))
    repositories = held.select("secret", "repository").distinct().groupBy("secret").agg(
        F.count("*").alias("repositories"))
    live = (F.col("owners") < widely) & (F.col("repositories") < everywhere)
    named = F.col("span.rank") < len(KINDS)
    judged = held.join(owners.join(repositories, "secret"), "secret").groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(named, F.col("span")))).alias("found"),
        F.array_sort(F.collect_list(F.when(named | live, F.col("span")))).alias("spans"),
        F.count_if(live).alias("live"), F.count_if(named & ~live).alias("examples"),
        F.max("repositories").alias("most_repositories"))
    none = F.array().cast(judged.schema["found"].dataType)
    return found.select("row", "id").join(judged, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("found", none).alias("found"), F.coalesce("spans", none).alias("spans"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("live", "examples", "most_repositories")))


def digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
