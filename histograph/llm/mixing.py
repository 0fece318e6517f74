"""Mix sources to target weights by budgets that flow down a tree of domains, languages and sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histograph.session import materialize

#: Levels of the tree from the top, epochs a source may be repeated for, and the seed of their orders.
LEVELS = ["domain", "lang", "source"]
MAX_EPOCHS = 4
SEED = 11
#: Documents of a source that are put in order at once to find where its token prefix ends.
FEW = 1 << 10


def text_form(text: Column) -> Column:
    """A domain for documents that name none: how long their text is."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1_000, "short").when(size < 10_000, "medium").otherwise("long")


def share_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``total`` among its children by ``weight``, up to their ``capacity``.

    What a child can't use goes to its siblings by their weights.  Adds ``budget``.  With the children in
    order of capacity over weight, the tokens a unit of weight gets rise while children are full and
    fall after, so their highest value is the one that uses up the total.
    """
    order = Window.partitionBy(parents).orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), *LEVELS[: len(parents) + 1])
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rated = nodes.withColumn("rate", F.try_divide(F.col("total") - before, weight))
    rate = F.coalesce(F.max("rate").over(Window.partitionBy(parents)), F.lit(0.0))
    return rated.withColumn("budget", F.greatest(F.lit(0.0), F.least("capacity", F.col("weight") * rate))).drop("rate")


def budgets(leaves: DataFrame, total: float, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Give each leaf a token budget.

    ``leaves`` has the :data:`LEVELS`, ``tokens`` and ``weight``; a branch weighs as much as its leaves.
    Budgets go down level by level, and no branch gets more than its leaves can fill in
    ``max_epochs``.  So a shortage goes to the siblings first, and only what a whole branch
    can't use goes to its neighbours.
    """
    leaves = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs))
    above = None
    for depth in range(1, len(LEVELS) + 1):
        path, parents = LEVELS[:depth], LEVELS[: depth - 1]
        nodes = leaves.groupBy(path).agg(F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight"), F.sum("tokens").alias("tokens"))
        nodes = nodes.join(above, parents) if above is not None else nodes.withColumn("total", F.lit(float(total)))
        shared = share_budget(nodes, parents)
        above = shared.select(*path, F.col("budget").alias("total"))
    return shared.select(*LEVELS, "tokens", "budget")


def _place(epoch: Column, doc_id: Column, seed: int) -> Column:
    """A document's place in an epoch's order."""
    return F.xxhash64(F.lit(seed), epoch, doc_id)


def crossing_documents(placed: DataFrame) -> DataFrame:
    """The document of each leaf that its last epoch has no full room for.

    ``placed`` has a row per document: the :data:`LEVELS`, the epoch's ``rest`` of the budget, ``place`` and
    ``tokens``.  Returns the levels, ``end`` (the place), ``left`` (what the documents before it leave of the rest) and ``next`` (its
    tokens; documents of one place go together).  Places are narrowed down range by range, so that no
    leaf's documents meet in one task.
    """
    inside, shift = placed.withColumn("before", F.lit(0).cast("long")), 56
    while True:
        upto = Window.partitionBy(LEVELS).orderBy("range")
        ranges = inside.withColumn("range", F.shiftright("place", shift)).groupBy(*LEVELS, "rest", "before", "range")
        ranges = ranges.agg(F.sum("tokens").alias("n"), F.count("*").alias("rows"))
        ranges = ranges.withColumn("upto", F.col("before") + F.sum("n").over(upto)).where("upto > rest")
        last = ranges.groupBy(*LEVELS, "rest").agg(F.min(F.struct("range", (F.col("upto") - F.col("n")).alias("before"), "n", "rows")).alias("last"))
        stored = materialize(last.select(*LEVELS, "rest", "last.*"), "epoch-ranges", {"rows": F.max("rows")})
        if not shift:
            return stored.df.select(*LEVELS, F.col("range").alias("end"), (F.col("rest") - F.col("before")).alias("left"), F.col("n").alias("next"))
        found = stored.df.select(*LEVELS, "range", "before")
        inside = placed.withColumn("range", F.shiftright("place", shift)).join(found, [*LEVELS, "range"]).drop("range")
        shift = shift - 8 if (stored.metrics["rows"] or 0) > FEW else 0


def spend_rest(leaves: DataFrame) -> DataFrame:
    """Decide which leaves also take the document that crosses the end of their budget.

    ``leaves`` has ``left``, ``next`` and ``empty``, whether the leaf has nothing yet.  An empty leaf takes it.
    For the others what siblings leave unspent is put together and buys as many of these documents as come
    closest to it; the rest goes to the siblings of their parent, and so on up the tree.
    Adds ``extra``.
    """
    leaves = leaves.withColumn("extra", F.col("empty"))
    for depth in range(len(LEVELS) - 1, -1, -1):
        branch = Window.partitionBy(LEVELS[:depth])
        unspent = F.sum(F.col("left") - F.when(F.col("extra"), F.col("next")).otherwise(0)).over(branch)
        price = F.when(F.col("extra"), 0).otherwise(F.col("next"))
        order = branch.orderBy(F.col("next") - 2 * F.col("left"), *LEVELS).rowsBetween(Window.unboundedPreceding, 0)
        leaves = leaves.withColumns({"unspent": unspent, "price": F.sum(price).over(order)})
        leaves = leaves.withColumn("extra", F.col("extra") | (F.col("price") - F.col("next") / 2 <= F.col("unspent"))).drop("unspent", "price")
    return leaves


def mix_sources(
    docs: DataFrame, domain: Column | None = None, weights: DataFrame | None = None, total: float | None = None,
    id_col: str = "doc_id", text_col: str = "text", max_epochs: int = MAX_EPOCHS, seed: int = SEED,
) -> tuple[DataFrame, str]:
    """Select documents so that each source fills its token budget.

    ``weights`` has the :data:`LEVELS` and ``weight``; leaves it lacks get none.  By default a leaf weighs the
    square root of its tokens, which lifts small sources.  ``total`` defaults to the tokens at
    hand.  Tokens are words between white space.  Each epoch of a leaf has a seeded order of its own.  The
    leaf gets all documents for each epoch its budget covers, and of the next epoch the
    documents from the start whose tokens still fit.  Whether it gets one more is for :func:`spend_rest` to say.

    Returns a row per document and epoch with all columns of ``docs`` and one more for the epoch, from
    0, and that column's name.  A source without a budget or without words is left out.  Null levels count
    as empty names, null texts as no tokens.  Rows with equal ids are taken or left together.
    """
    epoch = "epoch"
    while epoch in docs.columns:
        epoch += "_"
    domain = text_form(F.col(text_col)) if domain is None else domain
    path = [domain, *(F.col(x) if x in docs.columns else F.lit("") for x in LEVELS[1:])]
    path = [F.coalesce(x.cast("string"), F.lit("")).alias(name) for x, name in zip(path, LEVELS)]
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0))
    sizes = materialize(docs.select(*path, F.col(id_col).alias("id"), words.cast("long").alias("tokens")), "document-sizes").df

    leaves = sizes.groupBy(LEVELS).agg(F.sum("tokens").alias("tokens"))
    if weights is None:
        leaves = leaves.withColumn("weight", F.sqrt("tokens"))
    else:
        leaves = leaves.join(weights.select(*LEVELS, F.col("weight").cast("double").alias("weight")), LEVELS, "left").fillna(0.0, ["weight"])
    if total is None:
        total = sizes.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    epochs = F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(0)).cast("int")
    plan = budgets(leaves, total, max_epochs).withColumn("epochs", epochs)
    plan = materialize(plan.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "budgets").df

    open_ends = plan.where((F.col("budget") > 0) & (F.col("epochs") < max_epochs)).select(*LEVELS, "epochs", "rest")
    placed = sizes.join(open_ends, LEVELS).select(*LEVELS, "rest", "tokens", _place(F.col("epochs"), F.col("id"), seed).alias("place"))
    ends = plan.join(crossing_documents(placed), LEVELS)
    ends = spend_rest(ends.withColumn("empty", (F.col("epochs") == 0) & (F.col("left") == F.col("rest")))).select(*LEVELS, "end", "extra")
    ends = plan.join(ends, LEVELS, "left").select(*[F.col(x).alias(f"_{x}") for x in LEVELS], "epochs", "end", "extra", "budget")
    ends = materialize(ends.where("budget > 0").drop("budget"), "epoch-ends").df

    same = [p == ends[f"_{name}"] for p, name in zip(path, LEVELS)]
    place = _place(ends.epochs, docs[id_col], seed)
    partly = ends.end.isNull() | (place < ends.end) | (ends.extra & (place == ends.end))
    copies = ends.epochs + F.when(partly & (ends.epochs < max_epochs), 1).otherwise(0)
    numbers = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
    return docs.join(ends, same[0] & same[1] & same[2]).select(*[docs[c] for c in docs.columns], F.explode(numbers).alias(epoch)), epoch
