import pytest

from tests.support.builders import make_queue_group, make_poll
from tests.support.compare import assert_same_rows, rows, values
from tests.support.frames import make_polls_df
from yardbook.sources.exports import Exports
from yardbook.sources.polls import parse_polls, read_poll_files, write_poll_files

NOON = "2024-06-28 12:00"
LATER = "2024-06-28 12:05"


# These API responses are deliberately corrupt.
@pytest.mark.parametrize(
    "reply, status",
    [
        (make_poll(1, NOON, make_queue_group(), http_status=None), "http_error"),
        (
            make_poll(
                1, NOON, body=make_poll(1, NOON, make_queue_group())["body"][:-1]
            ),
            "malformed",
        ),
        (
            make_poll(
                1, NOON, body=make_poll(1, NOON, make_queue_group())["body"] + "}"
            ),
            "malformed",
        ),
        (make_poll(1, NOON, body="{'content': []}"), "malformed"),
        (make_poll(1, NOON, body='{"content": {}}'), "malformed"),
        (make_poll(1, NOON, make_queue_group(grp_agents_total="many")), "malformed"),
        (make_poll(1, NOON), "no_group"),
        (make_poll(1, NOON, None, make_queue_group("incoming ")), "no_group"),
        (
            make_poll(1, NOON, make_queue_group(grp_stats=[]), make_queue_group()),
            "incomplete",
        ),
        (make_poll(1, NOON, make_queue_group(grp_stats=[None, {}])), "incomplete"),
        (make_poll(1, NOON, make_queue_group(agents=None)), "incomplete"),
        (
            make_poll(1, NOON, make_queue_group(agents=[], grp_stats=[{}], extra=[1])),
            "ok",
        ),
    ],
)
def test_parse_polls_assigns_first_matching_status(spark, reply, status):
    assert values(parse_polls(make_polls_df(spark, [reply])), "status") == [status]


def test_polls_round_trip_through_files(spark, odd_dir, tmp_path):
    polls_df = Exports(spark, odd_dir).polls()
    write_poll_files(polls_df, str(tmp_path))
    assert_same_rows(read_poll_files(spark, str(tmp_path)), polls_df)
