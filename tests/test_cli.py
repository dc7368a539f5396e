import json

import pytest

from snapsync.cli import main
from snapsync.jobs import discover_jobs
from tests.support import WEEKS, landing_folder_path, collect_sorted, write_dump

SHOP_CONFIG = {
    "tables": [
        {
            "name": "products",
            "file": "products.tsv",
            "fields": [{"header": "Sku", "width": 4}, {"header": "Tags", "width": 40}],
            "key": ["sku"],
            "lookups": ["tags"],
        }
    ],
    "lists": [
        {
            "table": "products",
            "column": "tags",
            "dimension": {
                "name": "tags",
                "id_column": "tag_id",
                "name_column": "tag",
                "width": 10,
            },
            "bridge": "product_tags",
        }
    ],
}


@pytest.fixture
def shop(store, tmp_path):
    (tmp_path / "shop.json").write_text(json.dumps(SHOP_CONFIG))
    return lambda *args: main(
        [*map(str, args), "--store", store.root, "--feed", str(tmp_path / "shop.json")]
    )


def test_sync_merges_late_arriving_folder_for_synced_date(store, shop, tmp_path):
    landing_dir = tmp_path / "landing"
    write_dump(
        landing_folder_path(landing_dir, 0), "products.tsv", ["Sku\tTags", "a\told"]
    )
    write_dump(
        landing_folder_path(landing_dir, 1), "products.tsv", ["Sku\tTags", "a\tnew"]
    )
    shop("sync", "--input", landing_dir)
    write_dump(
        landing_folder_path(landing_dir, 0, "b"),
        "products.tsv",
        ["Sku\tTags", "b\tlate"],
    )
    with pytest.raises(SystemExit, match="would undo"):
        shop(
            "load",
            "--input",
            landing_folder_path(landing_dir, 0, "b"),
            "--date",
            WEEKS[0],
        )
    shop("sync", "--input", landing_dir)
    assert collect_sorted(store.read("products"), "sku", "tags") == [
        ("a", "new"),
        ("b", "late"),
    ]


def test_watch_populates_dimension_table(store, shop, tmp_path):
    write_dump(
        landing_folder_path(tmp_path / "landing", 0),
        "products.tsv",
        ["Sku\tTags", "a\tred,big"],
    )
    shop("watch", "--input", tmp_path / "landing")
    assert collect_sorted(store.read("tags"), "tag_id", "tag") == [
        (1, "big"),
        (2, "red"),
    ]


def test_rejected_load_exits_with_error(store, shop, tmp_path):
    write_dump(
        tmp_path / "dumps", "products.tsv", ["Sku\tTags", "a\t\\N", "too-long\t\\N"]
    )
    with pytest.raises(SystemExit, match="refused.*products"):
        shop("load", "--input", tmp_path / "dumps", "--date", WEEKS[0], "--strict")
    shop("load", "--input", tmp_path / "dumps", "--mode", "full")
    assert collect_sorted(store.read("products"), "sku") == [("a",)]


def test_missing_or_incomplete_input_folder_leaves_store_unchanged(store, tmp_path):
    with pytest.raises(SystemExit, match="has no folder"):
        main(["sync", "--input", str(tmp_path / "nowhere"), "--store", store.root])
    write_dump(tmp_path / "dumps", "title.ratings.tsv.gz", ["tconst", "tt1"])
    with pytest.raises(SystemExit, match="lacks name.basics"):
        main(
            [
                "load",
                "--input",
                str(tmp_path / "dumps"),
                "--store",
                store.root,
                "--mode",
                "full",
            ]
        )
    assert not store.table("title_ratings").version


def test_lists_and_runs_jobs(spark, awkward, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    main(
        [
            "run",
            "distinct_tokens",
            "--data",
            awkward,
            "--result",
            str(tmp_path / "tokens"),
        ]
    )
    assert ("News",) in collect_sorted(spark.read.parquet(str(tmp_path / "tokens")))
    with pytest.raises(SystemExit, match="no setting chunk_rows"):
        main(["run", "distinct_tokens", "--data", awkward, "--chunk-rows", "5"])
