"""I-Match fingerprints: hashes of a text's informative terms under random lexicon subsets.

Terms that too many or too few documents hold say little about a text, so a fingerprint keeps those within a
band of inverse document frequency. A hash over all of them would change with any edit. Instead, random subsets
of the lexicon are hashed apart, each thin enough to hold about one term of the text: those without an edited term
stay as they were, and the share of equal ones tells how alike two texts are. Copies of a text count once in the frequencies,
and a text with too few terms in the band adds its rarest others, so that texts of common words have several hashes too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.session import stored

#: Lexicon subsets of each thinness; a text uses two, the second half as dense as the first.
SUBSETS = 16
#: A text with fewer terms in the band adds others.
LEAST_TERMS = 8
#: At most so many texts that have copies, 8 MB, are sent to all executors.
BROADCAST_ROWS = 500_000
WHITE = r"[\x20\x09-\x0D]+"


def terms_of(text: Column) -> Column:
    """Hashes of the distinct words of a text, whatever their case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def level_of(terms: Column) -> Column:
    """How often the lexicon is halved for a text, so that about one of its terms is in each subset."""
    return F.greatest(F.lit(0), F.floor(F.log2(F.size(terms) / SUBSETS + 1e-9))).cast("int")


def in_level(term: Column, level: Column) -> Column:
    """Whether a term is left in the lexicon after it has been halved ``level`` times."""
    return F.pmod(F.shiftrightunsigned(term, 8), F.pow(F.lit(2), level).cast("long")) == 0


def lexicon(docs: DataFrame, text: str, least_documents: int, most_share: float) -> tuple[DataFrame, DataFrame]:
    """Terms whose document frequency is within the band, and one row with an array of those above it, rarest first.

    Frequencies are counted over distinct texts. As each term above the band is in a fixed share of them, the array is no
    longer than a few texts.
    """
    copies = stored(docs.groupBy(F.xxhash64(text).alias("its_text")).agg(F.count("*").alias("copies")), "text-copies")
    repeated = copies.filter("copies > 1")
    repeated = F.broadcast(repeated) if repeated.count() <= BROADCAST_ROWS else repeated
    most = F.greatest(F.lit(copies.count() * most_share), F.lit(2.0))
    # the copies of a text share its count of one
    counts = stored(
        docs.select(F.xxhash64(text).alias("at"), F.col(text).alias("its_words")).join(repeated, F.col("at") == F.col("its_text"), "left")
        .select((1 / F.coalesce("copies", F.lit(1))).alias("part"), F.explode(terms_of(F.col("its_words"))).alias("term"))
        .groupBy("term").agg(F.round(F.sum("part")).cast("long").alias("documents")).filter(F.col("documents") >= least_documents), "lexicon")
    above = counts.filter(F.col("documents") > most).agg(F.array_sort(F.collect_list(F.struct("documents", "term"))).alias("above"))
    return counts.filter(F.col("documents") <= most).select("term"), above.select(F.col("above.term").alias("common_terms"))


def enough_terms(known: Column, terms: Column, common: Column) -> Column:
    """The ``known`` terms of a text, and if they are too few, its rarest ``common`` ones and then those of no other text."""
    frequent = F.array_intersect(common, terms)
    others = F.concat(frequent, F.array_sort(F.array_except(F.array_except(terms, frequent), known)))
    return F.when(F.size(known) >= LEAST_TERMS, known).otherwise(F.slice(F.concat(known, others), 1, LEAST_TERMS))


def subset_hashes(terms: Column, level: Column, whole: Column) -> Column:
    """A hash for each lexicon subset that holds any of the sorted ``terms``, or else one of the whole text."""
    ordered = F.array_sort(terms)

    def hashed(number: Column) -> Column:
        own = F.filter(ordered, lambda term: (F.pmod(term, F.lit(SUBSETS)) == F.pmod(number, F.lit(SUBSETS)))
                       & in_level(term, level + F.floor(number / SUBSETS)))
        name = F.concat(F.hex(level + F.floor(number / SUBSETS)), F.lit("."), F.hex(F.pmod(number, F.lit(SUBSETS))), F.lit("."))
        return F.when(F.size(own) > 0, F.concat(name, F.lower(F.hex(F.xxhash64(own)))))

    hashes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(2 * SUBSETS - 1)), hashed), lambda value: value.isNotNull())
    return F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.concat(F.lit("text."), F.lower(F.hex(whole)))))


def fingerprints(texts: DataFrame, terms: DataFrame, common: DataFrame, columns: list[str]) -> DataFrame:
    """Add to each row an array ``<column>_hashes`` for each text column named.

    ``terms`` and ``common`` are the lexicon and the terms above its band. A text without words is hashed whole; a null text is
    empty. Equal texts have equal fingerprints. The text columns go.
    """
    kept = [name for name in texts.columns if name not in columns]
    sketches = []
    for name in columns:
        all_terms = F.col(f"{name}_terms")
        level = level_of(all_terms)
        sketches.append(F.struct(
            level.alias("level"), F.xxhash64(F.array_sort(all_terms)).alias("whole"),
            F.filter(all_terms, lambda term: in_level(term, level)).alias("terms")).alias(name))
    thin = stored(
        texts.select(*kept, *[terms_of(F.col(name)).alias(f"{name}_terms") for name in columns])
        .select(F.monotonically_increasing_id().alias("row"), *kept, *sketches), "fingerprint-terms")
    pairs = F.flatten(F.array(*[
        F.transform(F.col(f"{name}.terms"), lambda term: F.struct(F.lit(i).alias("text"), term.alias("term")))
        for i, name in enumerate(columns)]))
    known = (
        thin.select("row", F.explode(pairs).alias("pair")).select("row", "pair.text", "pair.term")
        .join(terms, "term", "left_semi")
        .groupBy("row").agg(*[F.collect_list(F.when(F.col("text") == i, F.col("term"))).alias(f"known{i}") for i in range(len(columns))])
    )
    none = F.array().cast("array<bigint>")
    return thin.join(known, "row", "left").crossJoin(F.broadcast(common)).select(*kept, *[
        subset_hashes(enough_terms(F.coalesce(f"known{i}", none), F.col(f"{name}.terms"), F.col("common_terms")), F.col(f"{name}.level"), F.col(f"{name}.whole")).alias(f"{name}_hashes")
        for i, name in enumerate(columns)])


def likeness(left: Column, right: Column) -> Column:
    """Share of equal hashes, of the fingerprint that has fewer."""
    return F.size(F.array_intersect(left, right)) / F.least(F.size(left), F.size(right))


def following(docs: DataFrame) -> DataFrame:
    """``key`` and ``next`` of each document by descending ``doc_id``, null last; after the last comes the first.

    A key is a ``doc_id`` with its text's hash, so equal rows are one document.
    """
    order = [F.desc_nulls_last("key.doc_id"), F.asc("key.tie")]
    placed = stored(
        docs.select(F.struct("doc_id", F.xxhash64("text").alias("tie")).alias("key")).distinct()
        .repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "document-order")
    own = Window.partitionBy("part").orderBy(*order)
    inside = placed.select("key", "part", F.lead("key").over(own).alias("next"), F.row_number().over(own).alias("place"))
    heads = inside.filter(F.col("place") == 1).select("part", F.col("key").alias("head"))
    parts = Window.partitionBy(F.lit(0)).orderBy("part")
    after = heads.select(
        F.col("part").alias("its_part"),
        F.coalesce(F.lead("head").over(parts), F.first("head").over(parts)).alias("next_head"))
    return inside.join(after, F.col("part") == F.col("its_part")).select("key", F.coalesce("next", "next_head").alias("next"))


def with_edited_text(docs: DataFrame) -> DataFrame:
    """``key``, ``next``, ``text`` and ``edited`` of each document.

    The edited text has its last third of characters replaced by as many from the start of the next document.
    """
    # both joins below read the same two columns, so that texts are shuffled once
    keyed = docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("at"), F.coalesce("text", F.lit("")).alias("text"))
    at = lambda name: F.xxhash64(F.col(f"{name}.doc_id"), F.col(f"{name}.tie"))
    sizes = docs.select(
        F.xxhash64("doc_id", F.xxhash64("text")).alias("at"),
        F.coalesce(F.floor(F.length("text") / 3), F.lit(0)).cast("int").alias("cut")).distinct()
    asked = following(docs).select(at("key").alias("at"), "key", "next").join(sizes, "at").select(
        at("next").alias("at"), F.struct("key", "next", "cut").alias("asker"))
    starts = (
        keyed.join(asked, "at")
        .select(at("asker.key").alias("at"), "asker", F.substring("text", F.lit(1), F.col("asker.cut")).alias("start"))
        .groupBy("at").agg(F.first("asker").alias("asker"), F.first("start").alias("start"))
    )
    kept = F.substring("text", F.lit(1), F.length("text") - F.col("asker.cut"))
    return keyed.join(starts, "at").select("asker.key", "asker.next", "text", F.concat(kept, "start").alias("edited"))


def compare_with_edits(docs: DataFrame, least_documents: int = 2, most_share: float = 0.1) -> DataFrame:
    """Fingerprint each document and its edited text, and tell how alike they are to each other and to the next one's."""
    terms, common = lexicon(docs, "text", least_documents, most_share)
    texts = with_edited_text(docs).select(
        "key", "next", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "text", "edited")
    marked = stored(fingerprints(texts, terms, common, ["text", "edited"]), "fingerprints")
    others = marked.select(F.col("key").alias("next_key"), F.col("text_hashes").alias("next_hashes")).dropDuplicates(["next_key"])
    same = F.col("next.doc_id").eqNullSafe(F.col("next_key.doc_id")) & F.col("next.tie").eqNullSafe(F.col("next_key.tie"))
    return marked.join(others, same).select(
        F.col("key.doc_id").alias("doc_id"), "n_chars", "edited_sha256",
        F.concat_ws(" ", "text_hashes").alias("fingerprint"), F.concat_ws(" ", "edited_hashes").alias("edited_fingerprint"),
        likeness(F.col("text_hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("text_hashes"), F.col("next_hashes")).alias("near_next"))
