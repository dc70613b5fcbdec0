from tests.support import odd_tables
from tests.support.compare import assert_same_rows
from trendlearn.sources import matrix_csv
from trendlearn.sources.split_files import SplitFiles
from trendlearn.sources.tables import DATASET_LINES_SCHEMA

# Synthetic lines with a label and two pixels, most of them intentionally malformed.
LINES = {
    "3,0,255": (3, None),
    "003,000,0255": (3, None),
    "": (1, "wrong_width"),
    "x,0": (2, "wrong_width"),
    "3,0,0,": (4, "wrong_width"),
    "10,0,999": (3, "bad_label"),
    ",0,0": (3, "bad_label"),
    "3\n,0,0": (3, "bad_label"),
    "3,0,256": (3, "bad_pixel"),
    "3,,0": (3, "bad_pixel"),
    "3,0,": (3, "bad_pixel"),
    "3,0,1\r": (3, "bad_pixel"),
    "3,0,1\n": (3, "bad_pixel"),
    "3,0,4294967297": (3, "bad_pixel"),
    "3,0],[0": (3, "bad_pixel"),
}


def make_lines_df(spark, files):
    return spark.createDataFrame(odd_tables.make_line_rows(files), DATASET_LINES_SCHEMA)


def test_rejection_reason_is_first_failed_check(spark):
    parsed_df = matrix_csv.parse_labeled_lines(
        make_lines_df(spark, {0: LINES}), width=2
    )
    reasons_df = parsed_df.orderBy("byte_offset").select("n_fields", "reason")
    assert reasons_df.collect() == list(LINES.values())


def test_malformed_line_does_not_misalign_labels(spark):
    pixels_df = make_lines_df(spark, {0: ["1,1", "", "3,3", "4,4"], 2: ["5,5"]})
    labels_df = make_lines_df(spark, {0: ["?", "2", "3"], 4: ["9"]})
    files = SplitFiles(pixels_df, labels_df)
    assert_same_rows(
        files.parsed_images(width=2)
        .join(files.alignment(), ["file_id", "byte_offset"])
        .select("pixels", "line_no", "label"),
        [
            ([1, 1], 0, None),
            ([], 1, 2),
            ([3, 3], 2, 3),
            ([4, 4], 3, None),
            ([5, 5], 0, None),
        ],
    )
    assert_same_rows(
        files.check(width=2),
        [(0, 4, 3, 1, False), (2, 1, 0, 0, False), (4, 0, 1, 0, False)],
    )
