import numpy as np

from tests.compare import assert_rows_equal, collect_rows
from tests.model.book import NULL_BOX, boxes, group_by, split_fields, quote_field
from zonetag.plans import deliveries, exports


def test_tag_files_by_cell(spark, book):
    pois = [line for line in book.poi_lines if line.box]
    areas = [line for line in book.boundary_lines if line.is_area]
    envelopes = boxes(areas)
    labels = dict(book.tagged_lines)
    for poi in pois:
        if not poi.is_point:
            candidates = (areas[i] for i in np.flatnonzero(envelopes.covers(poi.box)))
            labels[poi] = min(
                (a.fields[0] for a in candidates if a.shape.contains(poi.shape)),
                default="",
            )
    gridded = book.with_grid_over(pois)
    boundaries_by_cell = gridded.by_cell(book.boundary_lines)
    assert_rows_equal(
        deliveries.tag_files_by_cell(spark, book.folder),
        [
            ("\t".join(p.fields), labels[p])
            for p, cell in gridded.cells_met(pois)
            if cell in boundaries_by_cell
        ],
    )


def test_tag_files_keep_all(spark, book):
    expected = [("\t".join(line.fields), label) for line, label in book.tagged_lines]
    assert_rows_equal(deliveries.tag_files_keep_all(spark, book.folder), expected)


def test_check_files_strict(spark, book):
    lines_by_file = group_by(
        book.poi_lines + book.boundary_lines, lambda line: (line.side, line.file_name)
    )
    expected = []
    for file_key, lines in lines_by_file.items():
        errors = [(line.line_no, line.fault) for line in lines if line.fault]
        expected.append(
            (
                *file_key,
                len(lines),
                len(errors),
                *min(errors, default=(None, None)),
                not errors,
            )
        )
    assert_rows_equal(deliveries.check_files_strict(spark, book.folder), expected)


def test_scan_poi_files(spark, book):
    expected = []
    for line in book.poi_lines:
        if not line.fault:
            extra_fields = "\t".join(line.fields[12:]) if line.fields[12:] else None
            fields = (*line.fields[:12], len(line.fields), extra_fields)
            expected.append(
                (line.file_name, line.line_no, *fields, *(line.box or NULL_BOX))
            )
    assert_rows_equal(deliveries.scan_poi_files(spark, book.folder), expected)


def test_scan_boundary_files(spark, book):
    assert_rows_equal(
        deliveries.scan_boundary_files(spark, book.folder),
        [
            (
                line.file_name,
                line.line_no,
                *line.fields[:3],
                len(line.fields),
                *(line.box or NULL_BOX),
            )
            for line in book.boundary_lines
            if not line.fault
        ],
    )


def test_quarantine_bad_lines(spark, book, tmp_path):
    lines = book.poi_lines + book.boundary_lines
    assert_rows_equal(
        deliveries.quarantine_bad_lines(spark, book.folder, str(tmp_path)),
        [
            (r.side, r.file_name, r.line_no, r.refusal, r.line_text)
            for r in lines
            if r.refusal
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/accepted").select(
            "side", "line_no", "line_text"
        ),
        [
            (line.side, line.line_no, line.line_text)
            for line in lines
            if not line.refusal
        ],
    )


def texts(poi, null_value):
    values = (
        null_value if value is None else str(value) for value in vars(poi).values()
    )
    return [value.replace("\r", " ").replace("\n", " ") for value in values]


def test_export_poi_lines(spark, book):
    expected = [["\t".join(texts(poi, "null"))] for poi in book.poi_rows]
    assert_rows_equal(exports.export_poi_lines(spark, book.folder), expected)


def test_export_lines_without_geometry(spark, book):
    expected = [["\t".join(texts(poi, "null")[:11]) + "\t"] for poi in book.poi_rows]
    assert_rows_equal(
        exports.export_lines_without_geometry(spark, book.folder), expected
    )


def test_export_quoted_round_trip(spark, book):
    lines = collect_rows(exports.export_quoted_round_trip(spark, book.folder))
    records = [texts(poi, "") for poi in book.poi_rows]
    assert_rows_equal([tuple(split_fields(line)) for (line,) in lines], records)
    assert_rows_equal(
        lines,
        [
            ["\t".join(quote_field(v) if '"' in v or "\t" in v else v for v in row)]
            for row in records
        ],
    )
