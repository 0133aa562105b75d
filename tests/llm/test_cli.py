"""End-to-end tests for the corpus CLI. All text, secrets and addresses are synthetic."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from gaugeline.llm.cli import main
from gaugeline.llm.queries import VOCABULARY
from gaugeline.session import using_settings
from tests.llm.corpus import make_documents, apply_random_edits, random_words
from tests.llm.test_personal_data import LABELLED_SCHEMA
from tests.support import assert_same_rows, make_df


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split(), spark)


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_cleaning_commands_chain_into_pipeline(spark, tmp_path, run, table):
    rng = random.Random(1)
    clean, item, passage, prefix_a, prefix_b = (
        random_words(rng, n) for n in (200, 30, 40, 60, 60)
    )
    texts = [
        clean,
        apply_random_edits(rng, clean, 2),
        random_words(rng, 50) + item,
        ["spam"] * 50,
    ]
    texts += [
        [*prefix_a, "password=hunter2hunter2", *passage],
        [*prefix_b, "me@mail.example", *passage],
    ]
    make_documents(spark, enumerate(map(" ".join, texts))).write.parquet(
        f"{tmp_path}/raw"
    )
    items = make_df(spark, [(0, " ".join(item))], "item_id LONG, text STRING")
    items.write.parquet(f"{tmp_path}/items")
    make_df(spark, [], LABELLED_SCHEMA).write.parquet(f"{tmp_path}/labelled")

    run("quality @raw @judged")
    run("near-copies @judged/kept=true @single")
    run("decontaminate @single @unseen --benchmark @items")
    run("passages @unseen @cut")
    run("secrets @cut @safe")
    run("personal-data @safe @done --labelled @labelled")

    assert_same_rows(table("judged/kept=false").select("doc_id"), [(3,)])
    expected = {
        0: clean,
        4: [*prefix_a, "[SECRET]", ""],
        5: [*prefix_b, "[PERSONAL]", ""],
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in expected.items()]
    assert_same_rows(table("done").select("doc_id", "text"), rows)


def test_token_counts_match_across_store_pack_and_count(spark, tmp_path, run, table):
    rng = random.Random(2)
    texts = [" ".join(random_words(rng, n)) for n in range(20)] + [
        "not an <|endoftext|> at all"
    ]
    make_documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/docs")
    tokenizer_args = (
        f"--tokenizer {os.environ['TOKENIZER_DIR']}/{VOCABULARY} --end-id 49407"
    )

    run(f"store-tokens @docs @store {tokenizer_args}")
    run("read-tokens @store @ids")
    run(f"pack @docs @sequences {tokenizer_args} --capacity 128")
    (tmp_path / "flat").mkdir()
    sequences = [row.ids for row in table("sequences").collect()]
    (tmp_path / "flat" / "all.bin").write_bytes(b"".join(sequences))
    run("count-tokens @flat @counts --separator 49407 --dtype <u4")

    assert table("ids").count() == len(texts) and max(map(len, sequences)) <= 4 * 128
    assert_same_rows(
        table("counts").select("n_tokens"), table("ids").select("n_tokens")
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path, run, table):
    rows = [(i, "copy" if i % 3 == 0 else f"{i:04}") for i in range(600)]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run("shard @docs @shards --shards 2")

    assert_same_rows(table("shards").select("doc_id", "text"), rows)
    for shard_id in range(2):
        part_files = sorted(
            (tmp_path / "shards" / f"shard={shard_id}").glob("*.parquet")
        )
        slots = np.concatenate([pq.read_table(path)["slot"] for path in part_files])
        assert len(part_files) > 1 and slots.tolist() == list(range(300))


def test_fails_fast_when_output_exists(tmp_path, run, capsys):
    (tmp_path / "taken").mkdir()
    with pytest.raises(SystemExit):
        run("passages @missing @taken")
    assert "new folder" in capsys.readouterr().err
