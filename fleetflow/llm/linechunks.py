"""Removing runs of lines that repeat across documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.tables import saved

#: A line feed before a line that is not blank.
BREAK = "\n(?=[^\\S\n]*\\S)"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def rows_of(text: Column) -> Column:
    """The lines of a text that are not blank, each with the blank lines after it; blank lines at the start come first."""
    return F.split(text, BREAK, -1)


def heads(text: Column) -> Column:
    """The first line of each of ``rows_of``."""
    return F.transform(rows_of(text), lambda x: F.substring_index(x, "\n", 1))


def chunk_starts(hashes: Column, first: Column, mean_lines: int) -> Column:
    """The places, from ``first`` on, where a rolling hash over the hashes of two neighbouring lines is a multiple of ``mean_lines``.

    These two lines alone decide, so lines put in or taken out elsewhere move no other boundary.
    """
    def rolled(k: Column) -> Column:
        before = F.get(hashes, k - 1)
        return F.shiftleft(before, 1).bitwiseXOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(F.get(hashes, k))

    return F.filter(F.sequence(first, F.size(hashes) - 1), lambda k: (k == first) | (F.pmod(rolled(k), F.lit(mean_lines)) == 0))


def chunks(text: Column, mean_lines: int, long_line: int) -> Column:
    """The chunks of a text: an array of (place, n, hash, inner, edge).

    ``inner`` has the pairs of neighbouring lines within a chunk and its lines of ``long_line``
    characters or more; ``edge`` is the pair of its last line and the next chunk's first. All are runs of
    lines: (place, n, hash). A chunk of two lines is its own pair. Blank lines do not count as neighbours.
    """
    def run(hashes: Column, place: Column, n: Column) -> Column:
        return F.struct(place.alias("place"), n.alias("n"), F.xxhash64(F.slice(hashes, place + 1, n)).alias("hash"))

    def cut(lines: Column, hashes: Column, starts: Column) -> Column:
        def chunk(place: Column, i: Column) -> Column:
            end = F.coalesce(F.get(starts, i + 1), F.size(lines))
            places = F.sequence(place, end - 1)
            pairs = F.filter(places, lambda k: (k + 1 < end) & (end - place > 2))
            long = F.filter(places, lambda k: F.length(F.get(lines, k)) >= long_line)
            return F.struct(run(hashes, place, end - place).alias("chunk"),
                            F.concat(F.transform(pairs, lambda k: run(hashes, k, F.lit(2))),
                                     F.transform(long, lambda k: run(hashes, k, F.lit(1)))).alias("inner"),
                            F.when(end < F.size(lines), run(hashes, end - 1, F.lit(2))).alias("edge"))

        return F.transform(starts, chunk)

    def of_lines(lines: Column) -> Column:
        first = F.when(lines[0].rlike("\\S"), 0).otherwise(1)
        return F.when(F.size(lines) > first, let(F.transform(lines, lambda x: F.xxhash64(x)), lambda hashes: let(
            chunk_starts(hashes, first, mean_lines), lambda starts: cut(lines, hashes, starts))))

    return let(heads(text), of_lines)


def with_lines(text: Column, found: Column) -> Column:
    """Each of the runs ``found`` in a text with its ``lines``."""
    return let(heads(text), lambda lines: F.transform(found, lambda c: F.struct(
        c["place"].alias("place"), c["n"].alias("n"), c["hash"].alias("hash"),
        F.array_join(F.slice(lines, c["place"] + 1, c["n"]), "\n").alias("lines"))))


def count_lines(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1


def without_repeated_chunks(docs: DataFrame, long_line: int = 100, mean_lines: int = 4) -> DataFrame:
    """(doc_id, text, n_lines, n_removed) for every row of ``docs``, without repeated runs of lines.

    A line goes if it and a neighbour stand together, byte for byte, in an earlier
    place too, in the same document or another; a line of ``long_line`` characters or more
    also goes alone. So a repeated run of two lines or more goes in full, wherever it starts, and
    the first place of every line stays. Places are ordered by (doc_id, text's hash, place). Blank
    lines between neighbours are not compared; those after a line go with it. ``n_removed`` counts the
    lines that go. A null text stays null and has no lines. Rows that share an id and a text
    count as one document; rows with a null id lose nothing.

    Texts are cut into chunks of about ``mean_lines`` lines where a rolling hash over line hashes
    says so, so copies are cut alike wherever they begin. A chunk that stands in an earlier place
    goes whole. Matches then grow beyond such chunks by pairs of neighbouring lines, drawn
    from the chunks that stay and from the edges between chunks: the first place of
    a pair is never inside a chunk that goes, as the chunk's own first place holds the pair too.

    Hashes find the runs that may repeat; only the lines of those are shuffled, and
    grouped by their bytes, with the smallest place taken before the shuffle.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("copy", F.xxhash64("text"))
    document = ["doc_id", "copy"]
    place = F.struct(*document, "chunk.place")

    named = texts.where("doc_id is not null")
    cut = saved(named.select(*document, F.inline(chunks(F.col("text"), mean_lines, long_line))), "line-chunks")
    copied = cut.where("chunk.n > 1").groupBy("chunk.hash").agg(
        F.count("*").alias("times"), F.min(place).alias("first")).where("times > 1").select(F.col("hash").alias("same"), "first")
    whole = F.when(F.col("chunk.n") > 1, F.array("chunk"))
    grown = F.when(F.col("first").isNull() | (F.col("first") == place), F.col("inner"))
    nothing = F.array().cast(cut.schema["inner"].dataType)
    runs = saved(cut.join(copied, F.col("chunk.hash") == F.col("same"), "left").select(*document, F.inline(F.concat(
        F.coalesce(whole, nothing), F.coalesce(grown, nothing), F.array_compact(F.array("edge"))))), "line-runs")

    repeated = runs.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    again = saved(runs.join(repeated, "hash").select(*document, "place", "n", "hash"), "repeated-runs")
    found = again.groupBy(*document).agg(F.collect_set(F.struct("place", "n", "hash")).alias("_found"))
    equal = named.join(found, document).select(*document, F.inline(with_lines(F.col("text"), F.col("_found")))).groupBy(
        "hash", "lines").agg(F.min(F.struct(*document, "place", "n")).alias("first"))
    kept = saved(equal.select("first.*"), "first-runs")
    gone = again.join(kept, [*document, "place", "n"], "left_anti").select(
        *document, F.explode(F.sequence("place", F.col("place") + F.col("n") - 1)).alias("place")).groupBy(*document).agg(
        F.collect_set("place").alias("_gone"))
    stay = let(rows_of(F.col("text")), lambda rows: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(rows) - 1), F.col("_gone")), lambda k: F.get(rows, k)))
    rest = texts.join(gone, document, "left").withColumn("_stay", F.when(F.col("_gone").isNotNull(), stay))
    left = F.array_join("_stay", "\n")
    n_lines = F.coalesce(count_lines(F.col("text")), F.lit(0)).cast("long")
    return rest.select(
        "doc_id", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left).alias("text"), n_lines.alias("n_lines"),
        F.when(F.col("_gone").isNull(), F.lit(0)).when(F.size("_stay") == 0, n_lines).otherwise(n_lines - count_lines(left)).cast(
            "long").alias("n_removed"))
