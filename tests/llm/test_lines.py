"""Runs of lines that are filled in several jobs, on texts made up for the test."""

import collections
import random

from radiolake.llm import lines


def _texts(seed: int, n: int) -> dict[int, str]:
    """Lines that one to forty documents hold; some are too short to count."""
    rng = random.Random(seed)
    common = [f"{'the same words stand here ' * (1 + k % 2)}{k} and there" for k in range(60)]
    return {i: "\n".join(rng.choice(common[: rng.randint(1, 60)]) for _ in range(rng.randint(0, 6))) for i in rng.sample(range(1000), n)}


def _plain(texts: dict[int, str]) -> dict[int, str]:
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[line].add(i)
    keeper = {line: max(ids) for line, ids in holders.items() if len(line) >= 40 and len(ids) >= 5}
    return {i: "\n".join(x for x in text.split("\n") if keeper.get(x, i) == i) for i, text in texts.items()}


def _frame(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def test_documents_added_in_several_jobs_count_together(spark, tmp_path):
    folder = str(tmp_path / "runs")
    texts = _texts(1, 120)
    ids = list(texts)
    parts = [{i: texts[i] for i in ids[k::3]} for k in range(3)]
    seen = {}
    for k, part in enumerate(parts):
        runs = lines.LineRuns.reopen(spark, folder) if k else lines.LineRuns(spark, folder)
        found = {r.doc_id: r.kept for r in lines.drop_repeated_lines(_frame(spark, part), runs, batches=k + 1).collect()}
        seen |= part
        expected = _plain(seen)
        assert found == {i: expected[i] for i in part}
    assert any(expected[i] != texts[i] for i in texts)
    documents = _frame(spark, texts)
    again = lines.without_repeated_lines(documents, lines.line_keys(documents), lines.LineRuns.reopen(spark, folder))
    assert {r.doc_id: r.kept for r in again.collect()} == expected
    assert {r.doc_id: r.kept for r in lines.drop_repeated_lines(documents).collect()} == expected


def test_stopped_job_leaves_the_runs_as_they_were(spark, tmp_path):
    runs = lines.LineRuns(spark, str(tmp_path / "runs"))
    first, second = _frame(spark, _texts(2, 40)), _frame(spark, _texts(3, 40))
    runs.add(lines.line_keys(first))
    before = sorted(map(tuple, runs.repeated().collect()))
    runs._put(0, lines.line_keys(second).selectExpr("hi", "lo", "9L as n", "doc_id as keeper").repartitionByRange("hi", "lo"))
    assert sorted(map(tuple, runs.repeated().collect())) != before
    assert sorted(map(tuple, lines.LineRuns.reopen(spark, runs.folder).repeated().collect())) == before
