"""Tests that rerunning a stateful job on the same store is idempotent unless its input has changed."""

import pyarrow.parquet as pq
import pytest

from snapsync.film import CREWS, RATINGS, TITLES
from snapsync.jobs import history, lists, search
from snapsync.plans.revisions import reset_if_revised
from tests.support import WEEKS, collect_sorted


@pytest.mark.parametrize(
    "job",
    [
        lists.assign_surrogate_keys,
        history.scd2_history,
        history.apply_change_feed,
        history.genre_totals_incremental,
        search.refresh_title_embeddings,
    ],
)
def test_rerun_writes_only_ledger_entry(spark, awkward, tmp_path, job):
    def list_non_ledger_paths():
        return sorted(
            path for path in tmp_path.rglob("*") if "sync_ledger" not in path.parts
        )

    job(spark, awkward, str(tmp_path))
    paths_before = list_non_ledger_paths()
    assert not job(spark, awkward, str(tmp_path)).isEmpty()
    assert list_non_ledger_paths() == paths_before


@pytest.mark.parametrize(
    "job",
    [
        history.scd2_history,
        history.apply_change_feed,
        history.genre_totals_incremental,
        search.refresh_title_embeddings,
    ],
)
def test_rerun_with_late_rows_matches_single_run(spark, awkward, tmp_path, job):
    for spec in (TITLES, RATINGS, CREWS):
        lines = pq.read_table(f"{awkward}/{spec.name}.parquet")
        pq.write_table(
            lines.take(list(range(0, len(lines), 2))), tmp_path / f"{spec.name}.parquet"
        )
    output_dir = str(tmp_path / "store")
    partial_result = collect_sorted(job(spark, str(tmp_path), output_dir))
    assert (
        collect_sorted(job(spark, awkward, output_dir))
        == collect_sorted(job(spark, awkward))
        != partial_result
    )


def test_table_is_reset_only_when_history_is_revised_and_rebuild_is_possible(
    spark, store
):
    table = store.table("derived").create("id bigint")
    reset_if_revised([table], {WEEKS[0]: "a", WEEKS[2]: "c"})
    table.append(spark.range(3), WEEKS[2].isoformat())
    reset_if_revised([table], {WEEKS[2]: "c", WEEKS[3]: "d"})
    reset_if_revised([table], {WEEKS[2]: "c", WEEKS[3]: "grown"})
    with pytest.raises(ValueError, match=f"cannot be rebuilt without {WEEKS[0]}"):
        reset_if_revised([table], {WEEKS[2]: "grown", WEEKS[3]: "grown"})
    assert table.read().count() == 3
    reset_if_revised(
        [table], {WEEKS[0]: "a", WEEKS[1]: "late", WEEKS[2]: "c", WEEKS[3]: "grown"}
    )
    assert table.read().isEmpty() and not table.has_applied(WEEKS[0].isoformat())
