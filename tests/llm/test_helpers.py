import random
import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.corpus import find_connected_components, split_words
from tests.support import assert_rows_equal, settings
from tillstar.llm.frames import iter_chunks, map_groups
from tillstar.llm.links import find_linked_components
from tillstar.llm.shingles import ShingleSets
from tillstar.llm.words import TokenizedTexts
from tillstar.session import create_local_df


def test_tokenized_words_and_hashes_match_reference_split():
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "\0",
        "é",
        "eightlen",
        "\xa0",
        "\x1c",
        " ",
        "\t",
        "\x0b",
        "\r\n",
    ]
    texts = [
        None if n % 9 == 0 else "".join(rng.choices(fragments, k=rng.randrange(30)))
        for n in range(3000)
    ]
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    expected = [split_words(text) for text in texts]
    actual = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert actual == sum(expected, []) and tokenized.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(actual))
        == len(set(tokenized.hashes()))
        == len(set(zip(actual, tokenized.hashes())))
    )


def test_chunks_respect_size_limit_and_preserve_all_rows():
    texts = pa.array(["x" * size for size in [10] * 500 + [9000] + [10] * 500])
    chunks = list(iter_chunks(texts, 1000))
    assert pa.concat_arrays(chunks) == texts and all(
        len(chunk) == 1 or chunk.nbytes <= 1000 for chunk in chunks
    )


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    df = spark.range(900).withColumns(
        {"a": F.floor(F.sqrt("id")), "b": F.col("id") % 2}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        sizes_df = map_groups(
            df,
            ["a", "b"],
            lambda group: (group["a"][:1], [len(group)]),
            "a long, size long",
        )
        assert_rows_equal(sizes_df, df.groupBy("a", "b").count().drop("b"))


def test_connected_components_match_reference_when_edges_span_tasks(spark, monkeypatch):
    monkeypatch.setattr("tillstar.llm.links.EDGES_PER_CONTRACTION", 20)
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    components_df = find_linked_components(
        spark.range(300), create_local_df(spark, edges, "a long, b long")
    )
    assert_rows_equal(
        components_df.drop("size"), find_connected_components(range(300), edges).items()
    )


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        lambda: ShingleSets(pa.array(["a b c"]), 2).sizes[0]
    )
    worker_script = "import pickle, sys; sys.modules['tillstar'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=pickled_task, cwd=tmp_path
        ).strip()
        == b"2"
    )
