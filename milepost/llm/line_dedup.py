"""Remove exact and near-duplicate lines across a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.measures import CharacterSets, SimilarityMeasure
from milepost.llm.similarity import cluster_by_similarity
from milepost.llm.tables import document_key
from milepost.operators.bloom import bloom_join
from milepost.operators.evaluation import with_columns_evaluated_once
from milepost.workspace import scratch_scope

_PADDING = " \t\r\v\f"


def _trim_line(line: Column) -> Column:
    """Trim whitespace only if present, since ``btrim`` scans the whole line and few lines need it."""
    needs_trim = F.lit(False)
    for character in _PADDING:
        needs_trim |= line.startswith(character) | line.endswith(character)
    return F.when(needs_trim, F.btrim(line, F.lit(_PADDING))).otherwise(line)


def _find_duplicate_lines(docs: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return each ``document`` with lines to remove, and their zero-based indices as ``repeats``."""
    lines = (
        docs.select(document_key().alias("document"), "text")
        .select("document", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .select(
            F.struct("document", "number").alias("place"),
            _trim_line(F.col("line")).alias("text"),
        )
        .where("text <> ''")
    )
    with scratch_scope(docs.sparkSession) as materialize_result:
        duplicates = (
            cluster_by_similarity(lines, measure)
            .where("place <> first")
            .select("place.*")
        )
        return materialize_result(
            duplicates.groupBy("document").agg(F.collect_set("number").alias("repeats"))
        )


def drop_repeated_lines(
    docs: DataFrame, measure: SimilarityMeasure = CharacterSets()
) -> DataFrame:
    """Return every row with duplicate lines removed from ``text`` and ``lines_removed`` added.

    Text is split on line feeds. Two lines match if their sets of seven-character shingles have a
    Jaccard similarity of at least 0.8, ignoring case and surrounding whitespace. In each connected
    component of matches, within or across documents, the line with the lowest ``doc_id`` and line
    number is kept unchanged.

    Blank lines are always kept, so null and empty texts are unchanged. A document may lose all its
    lines. Null ids sort last, and rows with the same id and text count as one document and get the
    same result. Texts and lines are never truncated for comparison. Other columns pass through,
    except that an existing ``lines_removed`` is overwritten. Empty input produces empty output.
    """
    rows = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    rows = bloom_join(rows, _find_duplicate_lines(docs, measure), "document", "left")
    rows = with_columns_evaluated_once(
        rows, lines=F.when(F.col("repeats").isNotNull(), F.split("row.text", "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "repeats"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce(deduplicated_text, "row.text"))
        .withField("lines_removed", F.zeroifnull(F.array_size("repeats")))
    )
    return rows.select(F.inline(F.array(row)))
