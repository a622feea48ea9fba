"""Word counts stay the same however many tasks gather them."""

import re

from caselens import jobs
from caselens.plans import escalation
from caselens.plans.escalation_sql import ESCALATION_TERMS_SQL
from compare import assert_same_rows
from conftest import duck_for


def test_tasks_gather_few_comments(spark, tiny, monkeypatch):
    monkeypatch.setattr(escalation, "COMMENTS_PER_TASK", 50)
    duck = duck_for(tiny)
    tasks = duck.execute("SELECT ceil(count(*) / 50)::INT FROM case_comments WHERE is_published").fetchone()[0]
    found = jobs.escalation_terms(spark, tiny)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(_row#\w+, (\d+)\)", plan)[0] == str(tasks)
    assert_same_rows(found, duck.execute(ESCALATION_TERMS_SQL).df())
