"""Texts cut in three and reordered, so that a model learns to fill in the middle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.llm.tables import free_name, small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
# Units that one link of an express lane passes in the lane below.
_STRIDE = 16


def lanes(widths: list[int], stride: int = _STRIDE) -> list[list[tuple[int, int]]]:
    """An indexable skip list over units of ``widths`` code points.

    Each link holds how many units and how many code points it passes.  The
    lowest lane has a link for every unit, each lane above one for every
    ``stride`` links of the lane below.
    """
    built = [[(1, width) for width in widths]]
    while len(built[-1]) > stride:
        below = built[-1]
        runs = [below[at:at + stride] for at in range(0, len(below), stride)]
        built.append([(sum(units for units, _ in run), sum(width for _, width in run)) for run in runs])
    return built


def seek(built: list[list[tuple[int, int]]], rank: int, stride: int = _STRIDE) -> int:
    """Code points before unit number ``rank``, found from the highest lane down."""
    at = units = width = 0
    for lane in reversed(built):
        at *= stride
        while at < len(lane) and units + lane[at][0] <= rank:
            units, width, at = units + lane[at][0], width + lane[at][1], at + 1
    return width


def line_widths(text: str) -> list[int]:
    """Code points of each line with its line feed; a last line may lack one, and an empty text has no lines."""
    widths = [len(line) + 1 for line in text.split("\n")]
    widths[-1] -= 1
    return widths if widths[-1] else widths[:-1]


def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Number of lines, and code points before the two cuts, whose draws are reduced to 0 .. lines."""
    for texts, *draws in batches:
        rows = []
        for text, *drawn in zip(texts, *draws):
            widths = line_widths(text.as_py())
            built = lanes(widths)
            low, high = sorted(draw.as_py() % (len(widths) + 1) for draw in drawn)
            rows.append({"units": len(widths), "first": seek(built, low), "second": seek(built, high)})
        yield pa.array(rows, pa.struct([("units", pa.int64()), ("first", pa.int32()), ("second", pa.int32())]))


def _draw(id_column: str, seed: int, number: int) -> Column:
    """The ``number``-th of four 32-bit draws that depend on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = SEED,
                   cut_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Add columns lines, form, prefix_chars, middle_chars and output to each document.

    A text is cut at two line starts or ends drawn from a hash of its id.  Form
    ``psm`` gives prefix, suffix and middle, each after its mark; ``spm`` gives
    the suffix first, to ``suffix_first_percent`` of the texts.  ``plain`` is the text as it is:
    empty texts, texts that hold a mark and all but ``cut_percent`` of the others.
    ``restored`` turns the output back into the text.

    NULL texts count as empty, a NULL id draws like an empty one, and rows
    with the same id are cut by the same draws.  All other columns stay; one
    that has the name of a new column is replaced.
    """
    text, cuts = free_name(docs.columns, "whole_text"), free_name(docs.columns, "line_cuts")
    find = F.arrow_udf(_cuts, "struct<units: long, first: int, second: int>")
    marked = docs.withColumn(text, F.coalesce(text_column, F.lit("")))
    found = small_batches(marked).withColumn(cuts, find(text, _draw(id_column, seed, 1), _draw(id_column, seed, 2)))
    whole, first, second = F.col(text), F.col(cuts)["first"], F.col(cuts)["second"]
    plain = ((whole == "") | whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
             | (_draw(id_column, seed, 3) % 100 >= cut_percent))
    form = F.when(plain, "plain").when(_draw(id_column, seed, 4) % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(whole, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(whole, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(whole, second + 1, F.length(whole)))
    named = found.withColumns({"lines": F.col(cuts)["units"], "form": form})
    cut = F.col("form") != "plain"
    return named.withColumns({
        "prefix_chars": F.when(cut, first.cast("long")), "middle_chars": F.when(cut, (second - first).cast("long")),
        "output": F.when(~cut, whole).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
                   .otherwise(F.concat(prefix, suffix, middle))}).drop(text, cuts)


def restored(output: str, form: str) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of; the marks stand in it once each."""
    def after(mark: str) -> Column:
        return F.substring_index(output, mark, -1)

    def before(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, 1)

    return (F.when(F.col(form) == "plain", F.col(output))
            .when(F.col(form) == "spm", F.concat(before(after(PREFIX), MIDDLE), after(MIDDLE), before(after(SUFFIX), PREFIX)))
            .otherwise(F.concat(before(after(PREFIX), SUFFIX), after(MIDDLE), before(after(SUFFIX), MIDDLE))))
