"""The shareable click log hides users behind keyed codes and keeps everything else."""

import hashlib
import hmac

from logloom.plans.clicklog import parse_query_log, share_click_log_job
from tests.compare import data_dir


def test_users_become_keyed_codes(spark):
    folder = data_dir("odd")
    want = {tuple(r.asDict().values()) for r in parse_query_log(spark, folder).collect()}
    got = share_click_log_job(spark, folder, secret="s1").collect()
    code = lambda user: hmac.new(b"s1", user.encode(), hashlib.sha256).hexdigest()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == {(line, at, code(user), *rest) for line, at, user, *rest in want}
    other = share_click_log_job(spark, folder, secret="s2")
    assert not {r.user_code for r in other.collect()} & {r.user_code for r in got}
