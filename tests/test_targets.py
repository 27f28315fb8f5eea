"""Exports with several targets refuse to start when one of them exists."""

import pytest

from radiolake.plans import scoring


@pytest.mark.parametrize("job,last", [(scoring.score_test_fold, "aucs")])
def test_nothing_is_written_beside_an_existing_target(spark, sf0001, tmp_path, job, last):
    (tmp_path / last).mkdir()
    with pytest.raises(FileExistsError):
        job(spark, sf0001, out_dir=str(tmp_path))
    assert [p.name for p in tmp_path.iterdir()] == [last]
