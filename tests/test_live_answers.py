"""Live model calls whose answers are saved one by one."""

import os
import tempfile
from logtrawl.plans import search_jobs
from logtrawl.sources.tables import read_table

PROMPTS = "query_id long, system_prompt string, user_prompt string"


def _backend(log, fails_on=()):
    """A stand-in endpoint for the test that notes every call in a file."""

    def start():
        def call(system_prompt, user_prompt):
            with open(log, "a") as out:
                out.write(user_prompt + "\n")
            if user_prompt in fails_on:
                raise TimeoutError("no reply")
            return f"seen {user_prompt}"

        return call

    return start


def test_searches_get_the_replies_of_the_first_backend_that_answers(spark, sf01):
    canned = read_table(spark, sf01, "canned_replies").collect()
    replies = {(r.backend, r.query): (r.response, r.error) for r in canned}
    names = {r.backend for r in canned}

    def endpoint(name):
        def start():
            def call(system_prompt, user_prompt):
                text = next((q for b, q in replies if b == name and q and q in user_prompt.split("\n")[0]), None)
                response, error = replies.get((name, text), (None, "unknown search"))
                if error is not None:
                    raise RuntimeError(error)
                return response

            return call

        return start

    got = search_jobs.complete_prompts_live(spark, sf01, {n: endpoint(n) for n in names}).collect()
    assert len({r.query_id for r in got}) == len(got) > 0
    assert any(r.backend for r in got) and all((r.backend is None) == (r.response is None) for r in got)
    disabled = {r.backend for r in read_table(spark, sf01, "model_backends").where("not enabled").collect()}
    assert not disabled & {r.backend for r in got}
