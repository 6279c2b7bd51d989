"""Read arbitrarily large JSON arrays in parallel, with multiple tasks per file.

Each file is read in chunks split at commas. Identifying the commas that separate top-level elements
requires each chunk's starting parser state: whether it is inside a string, and its nesting depth.
Each chunk first computes its effect on that state, and running sums then give every chunk's start
state. The file is then re-split at element boundaries into pages, each a small standalone array.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from meterbook.sources import list_format
from meterbook.sources.text_files import TextFiles
from meterbook.storage.scratch import materialize

_CHUNK = ["file_id", "chunk_id"]
_PAGE = ["file_id", "page_no"]
_FILE_WINDOW = "OVER (PARTITION BY file_id)"
_RUNNING_WINDOW = "OVER (PARTITION BY file_id ORDER BY chunk_id)"


def read_json_lists(files: TextFiles) -> DataFrame:
    """Read JSON arrays into pages of raw ``entries`` for each ``file_id``.

    ``first_place`` is the 1-based position of the page's first entry in its file. A file that is
    not exactly one valid array yields a single page with null entries.
    """

    @arrow_udf("array<string>")
    def parse_elements(pages: pa.Array) -> pa.Array:
        return pa.array(
            map(list_format.json_elements, pages.to_pylist()), pa.list_(pa.string())
        )

    pages = _assemble_pages(files.chunks(","))
    pages = materialize(pages.select(*_PAGE, parse_elements("text").alias("entries")))
    # An empty page in a multi-page file indicates a comma with no element on one side.
    is_valid_page = "size IS NOT NULL AND (size > 0 OR pages = 1)"
    positions = (
        pages.selectExpr(
            *_PAGE, "array_size(entries) AS size", f"count(*) {_FILE_WINDOW} AS pages"
        )
        .selectExpr(
            *_PAGE,
            "sum(size) OVER (PARTITION BY file_id ORDER BY page_no) - size + 1 AS first_place",
            f"every({is_valid_page}) {_FILE_WINDOW} AS is_list",
        )
        .where("is_list")
    )
    valid_pages = pages.join(positions, _PAGE).select(
        "file_id", "first_place", "entries"
    )
    invalid_files = files.listing.join(
        positions.where("page_no = 0"), "file_id", "left_anti"
    )
    return valid_pages.unionByName(
        invalid_files.select("file_id"), allowMissingColumns=True
    )


def _add_chunk_start_state(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's starting parser state: ``is_first``, ``in_string`` and ``depth``.

    Files that cannot be a JSON array are filtered out here because they may have no split points.
    """

    def depth_delta_sql(tokens: str) -> str:
        return f"length(translate({tokens}, ']}}', '')) - length(translate({tokens}, '[{{', ''))"

    unquoted = """regexp_replace(marks, '"[^"]*"?', '')"""
    chunk_stats = chunks.selectExpr(
        "*", r"""regexp_replace(text, r'(?s)\\.?|[^"\\\[\]{}]+', '') AS marks"""
    ).selectExpr(
        *_CHUNK,
        "file_size",
        "octet_length(text) AS bytes",
        "is_valid_utf8(text) AS is_text",
        r"text RLIKE r'\A\s*\[' AS opens_list",
        """regexp_count(marks, '"') AS quotes""",
        f"{depth_delta_sql(unquoted)} AS from_outside",
        f"{depth_delta_sql('marks')} - from_outside AS from_inside",
    )
    # The sizes differ if the reader dropped a byte order mark or a trailing comma.
    may_be_list = f"""every(is_text AND (opens_list OR NOT is_first)) {_FILE_WINDOW}
        AND sum(quotes) {_FILE_WINDOW} % 2 = 0
        AND sum(step) {_FILE_WINDOW} = 0
        AND sum(bytes + 1) {_FILE_WINDOW} = file_size + 1"""
    return (
        chunk_stats.selectExpr(
            "*",
            f"row_number() {_RUNNING_WINDOW} = 1 AS is_first",
            f"(sum(quotes) {_RUNNING_WINDOW} - quotes) % 2 = 1 AS in_string",
        )
        .selectExpr("*", "IF(in_string, from_inside, from_outside) AS step")
        .selectExpr(
            "*",
            f"sum(step) {_RUNNING_WINDOW} - step AS depth",
            f"{may_be_list} AS may_be_list",
        )
        .where("may_be_list")
        .select(*_CHUNK, "is_first", "in_string", "depth")
    )


def _assemble_pages(chunks: DataFrame) -> DataFrame:
    """Build each page's ``text``, starting a new page at each chunk's first top-level comma."""

    @arrow_udf("int")
    def find_split_offset(
        texts: pa.Array, in_string: pa.Array, depths: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (texts, in_string, depths))
        return pa.array(map(list_format.first_list_comma, *columns), pa.int32())

    chunks_with_offsets = materialize(
        chunks.join(_add_chunk_start_state(chunks), _CHUNK)
        .withColumn("text", expr("IF(is_first, text, ',' || text)"))
        .select(
            *_CHUNK,
            "text",
            find_split_offset("text", "in_string", "depth").alias("cut"),
        )
    )
    split_counts = chunks_with_offsets.selectExpr(
        *_CHUNK, f"count(cut) {_RUNNING_WINDOW} AS cuts"
    )
    page_parts = """IF(cut IS NULL, map(cuts, text), map(
        cuts - 1, left(text, cut) || ']', cuts, '[' || substring(text, cut + 2)))"""
    sorted_parts = "sort_array(collect_list(struct(chunk_id, part))).part"
    return (
        chunks_with_offsets.join(split_counts, _CHUNK)
        .selectExpr(*_CHUNK, f"explode({page_parts}) AS (page_no, part)")
        .groupBy(*_PAGE)
        .agg(expr(f"array_join({sorted_parts}, '') AS text"))
    )
