"""Language identification by compression.

For each language a raw-content zstandard dictionary is cut from labelled texts. A text has
the language whose dictionary compresses it best; if the runner-up is nearly as good, the
text is rejected. Only letters count, in lower case, so markup, numbers and shouting don't
blur the sizes. Texts are compressed in blocks, which keeps the dictionary in reach to the
end of a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from metalstream.sources.tables import read_table

SAMPLE_TEXTS = 256  # texts per language in its dictionary
SAMPLE_BYTES = 512  # bytes of each
MOST_LANGUAGES = 500
BLOCK_BYTES = 4096
LEVEL = 9
MARGIN = 0.003
UNKNOWN = "und"


def _letters(text: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}]+", " ")))


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> dict[str, bytes]:
    """A dictionary for each language in ``lang_col``, from a sample of its texts: the
    beginnings of up to ``SAMPLE_TEXTS`` different ones, chosen by hash of ``id_col``.

    Rows without a label or letters are passed over. The labels must be a bounded set;
    more than ``MOST_LANGUAGES`` raise an error, since each costs a compression per text.
    """
    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.lit(3)).alias("h"))
    known = known.where("lang is not null and text is not null")
    counts = known.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(counts) > MOST_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MOST_LANGUAGES} values")
    if not counts:
        return {}
    # About 16 * SAMPLE_TEXTS rows of each language stay, so enough are left without copies.
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], 16.0 * SAMPLE_TEXTS / r["count"])])
    near = known.where(F.pmod("h", F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")])
    near = near.select("lang", "h", _letters(F.substring("text", 1, 4 * SAMPLE_BYTES)).alias("text")).where("text <> ''")
    near = near.groupBy("lang", "text").agg(F.min("h").alias("h"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))
    texts: dict[str, list[bytes]] = {}
    for r in near.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS).orderBy("lang", "rank").collect():
        texts.setdefault(r["lang"], []).append(r["text"].encode()[:SAMPLE_BYTES])
    return {lang: b" ".join(x) for lang, x in texts.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``; columns of these names are replaced.

    ``score`` is the share of bytes that the best language saves against the second best
    (1 if there is only one), and ``rejected`` says that it is below ``margin``. A text that
    is null or has no letter gets ``und`` with score 0 and is rejected, and so is every
    text if nothing was learned. Equal sizes go to the language first in the alphabet.
    """
    added = ("lang_pred", "score", "rejected")
    docs = docs.drop(*added)
    columns, languages = docs.columns, sorted(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard as zstd

        packers = []
        for lang in languages:
            content = zstd.ZstdCompressionDict(dictionaries[lang], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            packers.append(zstd.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False).compress)
        for batch in batches:
            best, score = [], []
            for text in batch["_letters"]:
                data = (text.as_py() or "").encode()
                if not data.strip() or not packers:
                    best.append(UNKNOWN)
                    score.append(0.0)
                    continue
                blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
                sizes = np.array([sum(len(pack(b)) for b in blocks) for pack in packers], float)
                first, second = np.argsort(sizes, kind="stable")[[0, min(1, len(sizes) - 1)]]
                best.append(languages[first])
                score.append(1 - sizes[first] / sizes[second] if first != second else 1.0)
            rejected = [lang == UNKNOWN or s < margin for lang, s in zip(best, score)]
            found = [pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.record_batch([*[batch[c] for c in columns], *found], [*columns, *added])

    kinds = StringType(), DoubleType(), BooleanType()
    schema = StructType([*docs.schema, *map(StructField, added, kinds)])
    return docs.withColumn("_letters", _letters(F.col(text_col))).mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by id, that no dictionary is cut from. Without an
    id a document isn't among them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, root, "documents")
    dictionaries = learn_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify(texts, dictionaries).select("doc_id", "held_out", "lang_pred", "score", "rejected")
