"""The scorecard and the recovered tax ids against plain SQL, and on a few made-up rows."""

from oracle import assert_same_rows

from stratalink.plans import scorecard


def test_scorecard(spark, sf01, odd):
    for folder in (sf01, odd):
        assert assert_same_rows(scorecard.bank_scorecard_job(spark, folder), folder, scorecard.BANK_SCORECARD_SQL) > 0
