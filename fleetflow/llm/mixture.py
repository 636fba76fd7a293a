"""Mixing the sources of a corpus to target weights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Parts that the documents of a source are dealt to by hash, so that running totals need no task that sees a whole source.
PARTS = 1024
#: Slots that a task makes at most, about, where there are more than the session's shuffle partitions make at that size.
TASK_SLOTS = 1 << 22


def before(value: str, *order: str, by: tuple[str, ...] = ()) -> Column:
    """Sum of ``value`` over the rows before this one."""
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """Words to take from each source: (source, number, source_size, target).

    ``sizes`` has (source, size) rows. Sources are numbered by code point, null
    last, and weighted by ``weights``, repeating. All words are shared out by
    weight; no source gives more than ``most_passes`` times its size, and what is
    above goes to the others by weight. Sources fill up in the order of size per
    weight, so running sums over that order give the final shares in one step.
    """
    order = F.col("source").asc_nulls_last()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "number", F.row_number().over(Window.orderBy(order)) - 1)
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights)).cast("int") + 1)).withColumn(
        "room", most_passes * F.col("source_size"))
    fill = (F.col("room") / F.col("weight")).asc(), "number"
    everything = Window.partitionBy()
    shared = weighted.withColumn(
        "each", (F.sum("source_size").over(everything) - before("room", *fill))
        / (F.sum("weight").over(everything) - before("weight", *fill))).withColumn(
        "full", F.col("room") <= F.col("each") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), "number", "each"))).over(everything)["each"]
    return shared.select("source", "number", "source_size", F.when(
        F.col("full"), F.col("room").cast("double")).otherwise(level * F.col("weight")).alias("target"))


def counted(first: Column, count: Column, name: str, chunk: int = 1 << 14) -> Column:
    """Sub-ranges (from, to) that split ``count`` numbers from ``first`` on, for a second explode."""
    return F.explode(F.transform(
        F.sequence(F.lit(0), F.floor((count - 1) / chunk)),
        lambda k: F.struct((first + k * chunk).alias("from"),
                           (first + F.least(count, (k + 1) * chunk) - 1).alias("to")))).alias(name)


def permuted(x: Column, size: Column, *key: Column, steps: int = 24) -> Column:
    """The number that a pseudorandom permutation of 0 to ``size`` - 1 puts in the place of ``x``; each ``key`` has its own.

    Each step pairs every number with its mirror image about a drawn centre, and a
    drawn coin of the pair tells whether the two change places. So it permutes
    ranges of any size, and needs no table of them.
    """
    def step(at: Column, k: Column) -> Column:
        mirrored = F.pmod(F.pmod(F.xxhash64(*key, k), size) - at, size)
        coin = F.pmod(F.xxhash64(*key, k, F.greatest(at, mirrored)), F.lit(2))
        return F.when(coin == 0, at).otherwise(mirrored)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), x.cast("long"), step)


def placed(docs: DataFrame, weights: tuple[int, ...], most_passes: int) -> DataFrame:
    """Every row of ``docs`` with its size, its source's figures, and where its words start in the source."""
    sized = saved(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixture-sizes")
    targets = saved(source_targets(sized, weights, most_passes), "mixture-targets")
    dealt = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS)))
    parts = dealt.groupBy("source", "part").agg(F.sum("size").alias("held"))
    starts = parts.select("source", "part", before("held", "part", by=("source",)).alias("part_start"))
    return (dealt.withColumn("inside", before("size", "doc_id", "size", by=("source", "part")))
            .join(starts.withColumnsRenamed({"source": "s", "part": "p"}), F.expr("source <=> s and part = p"))
            .join(targets.withColumnRenamed("source", "t"), F.expr("source <=> t"))
            .select("doc_id", "source", "number", "size", "source_size", "target",
                    (F.col("part_start") + F.col("inside")).alias("start")))


def mixture(rows: DataFrame, block_words: int = 64, shard_blocks: int = 1 << 14, seed: int = 0) -> DataFrame:
    """The mix, as pieces of documents in training order.

    ``rows`` comes from ``placed``. Returns (shard, slot, pass, doc_id, number, start,
    first, n_words): the slot of an output shard takes ``n_words`` words of a
    document from its word ``first`` on; ``pass`` tells how often the source was
    used up before.

    Each source's words are packed into blocks of ``block_words``. A source fills as
    many slots as its target asks for, and each slot falls to a shard by an even
    draw, so that the counts of a source over the shards are a multinomial draw with
    its target as total. The slots of a source run through its blocks, one pass after
    the other, each in the order of a pseudorandom permutation of its own, and slots
    and documents meet by block index. All draws are functions of the seed, so reruns agree.
    """
    per_source = rows.where("source_size > 0").groupBy("number").agg(
        F.first("source_size").alias("words"), F.first("target").alias("target"))
    blocks = F.ceil(F.col("words") / block_words)
    passes = F.floor(F.col("target") / F.col("words"))
    rest = F.least(blocks, F.round((F.col("target") - passes * F.col("words")) / block_words).cast("long"))
    quota = per_source.select("number", blocks.alias("blocks"), (passes * blocks + rest).alias("slots")).where("slots > 0")
    n_slots = quota.agg(F.sum("slots")).first()[0] or 0
    shards = max(1, -(-n_slots // shard_blocks))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_slots // TASK_SLOTS)
    turn = F.floor(F.col("j") / F.col("blocks"))
    block = permuted(F.col("j") % F.col("blocks"), F.col("blocks").cast("long"), F.col("number"), turn, F.lit(seed))
    slots = (quota.select("number", "blocks", counted(F.lit(0), F.col("slots"), "range")).repartition(tasks, "number", "range")
             .select("number", "blocks", F.explode(F.sequence("range.from", "range.to")).alias("j"))
             .select("number", turn.alias("pass"), block.alias("block"),
                     F.pmod(F.xxhash64("number", "j", F.lit(seed + 1)), F.lit(shards)).alias("shard"),
                     F.xxhash64("number", "j", F.lit(seed + 2)).alias("slot"))
             # Dealt anew, so that adaptive execution plans the join by what the slots take and not by the few rows they come from.
             .repartition("number", "block"))
    first_block, last_block = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = (rows.where("size > 0")
              .select("doc_id", "number", "start", "size", F.explode(F.sequence(first_block, last_block)).alias("block"))
              .select("doc_id", "number", "start", "block", (begin - F.col("start")).alias("first"), (end - begin).alias("n_words")))
    # Slots are made from a few ranges, so Spark takes them for small and would broadcast them all.
    return slots.join(pieces.hint("merge"), ["number", "block"]).select(
        "shard", "slot", "pass", "doc_id", "number", "start", "first", "n_words")


def words_taken(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """What the mix takes of every row of ``docs``: doc_id, size, source_size, target, taken (in words).

    Null and blank texts have size 0 and give nothing; a null source is a source of its own.
    Rows that repeat are documents of their own.
    """
    rows = saved(placed(docs, weights, most_passes), "mixture-rows")
    taken = mixture(rows).groupBy("number", "start").agg(F.sum("n_words").alias("taken"))
    sized = rows.where("size > 0").join(taken.hint("merge"), ["number", "start"], "left")
    columns = ["doc_id", "size", "source_size", "target"]
    return sized.select(*columns, F.coalesce("taken", F.lit(0)).cast("long").alias("taken")).union(
        rows.where("size = 0").select(*columns, F.lit(0).cast("long")))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """``docs`` with each text as the mix takes it, in the columns of ``docs``.

    A document taken whole several times has its text as often, on lines of its own;
    words of a partial pass follow, joined by spaces. Documents that the mix leaves
    out go; n_chars, where present, follows the text. Ids are taken as unique: rows
    that share one each get what the mix takes of any of them. Rows with a null id go.
    """
    rows = saved(placed(docs, weights, most_passes), "mixture-rows")
    used = mixture(rows).groupBy("doc_id", "number", "start", "first", "n_words").agg(
        F.count("*").alias("times")).groupBy("doc_id").agg(
        F.min("times").alias("_whole"), F.sum("n_words").alias("_covered"),
        F.array_sort(F.collect_list(F.struct("first", "n_words", "times"))).alias("_pieces"))
    sizes = rows.groupBy("doc_id").agg(F.sum("size").alias("_size"))
    plan = used.join(sizes.hint("merge"), "doc_id").select(
        "doc_id", F.when(F.col("_covered") == F.col("_size"), F.col("_whole")).otherwise(0).cast("int").alias("_whole"), "_pieces")
    extra = F.filter(F.flatten(F.transform("_pieces", lambda p: F.array_repeat(p, (p["times"] - F.col("_whole")).cast("int")))),
                     lambda p: p["n_words"] > 0)
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    # A lambda over a single element: the text is split once, not for each piece.
    joined = F.transform(F.array(words), lambda ws: F.array_join(F.transform(extra, lambda p: F.array_join(
        F.slice(ws, (p["first"] + 1).cast("int"), p["n_words"].cast("int")), " ")), " "))[0]
    out = (docs.join(plan.hint("merge"), "doc_id")
           .withColumn("text", F.concat_ws("\n", F.array_repeat("text", F.col("_whole")),
                                           F.when(F.size(extra) > 0, joined))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
