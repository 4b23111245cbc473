import numpy as np
import pyarrow as pa

from starloom.llm.shared_values import MANIFEST_SCHEMA, group_shared_values, write_value
from starloom.llm.tasks import task_folder


def test_values_round_trip_and_are_copied_only_within_size_limit(spark):
    task_dir = task_folder(spark)
    values = [
        {"name": "é", "none": np.zeros(0), "grid": np.full((3, 500), n)}
        for n in range(4)
    ]
    manifest = pa.concat_tables(
        write_value(value, n, task_dir) for n, value in enumerate(values)
    )
    max_copied_bytes = sum(manifest["size"].to_pylist()[:2])

    groups = group_shared_values(spark.createDataFrame(manifest), max_copied_bytes)
    assert [[handle.is_copied for handle in group] for group in groups] == [
        [1, 1],
        [0],
        [0],
    ]
    np.testing.assert_equal(
        [handle.value for group in groups for handle in group], values
    )


def test_empty_manifest_returns_one_empty_group(spark):
    assert group_shared_values(spark.createDataFrame([], MANIFEST_SCHEMA), 100) == [[]]
