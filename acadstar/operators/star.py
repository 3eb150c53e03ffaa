"""A lazily built star over one raw bundle.

`Star` names the conformed dimensions, resolved facts and the student summary
of a bundle. Every attribute is a lazy DataFrame built on first use; nothing
is computed until an action runs, and Catalyst prunes whatever a report does
not read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from acadstar.operators import conform, facts, summary
from acadstar.policy import DEFAULT_POLICY, Policy
from acadstar.sources.tables import Bundle


class Star:
    def __init__(self, bundle: Bundle, policy: Policy = DEFAULT_POLICY):
        self.b = bundle
        self.policy = policy

    # dimensions
    @cached_property
    def students(self) -> DataFrame:
        return conform.conform_student(self.b)

    @cached_property
    def courses(self) -> DataFrame:
        return conform.conform_course(self.b)

    @cached_property
    def instructors(self) -> DataFrame:
        return conform.conform_instructor(self.b)

    @cached_property
    def terms(self) -> DataFrame:
        return facts.term_dim(self.b)

    # facts
    @cached_property
    def grade_facts(self) -> DataFrame:
        return facts.grade_facts(self.b, self.policy)

    @cached_property
    def enrollment_facts(self) -> DataFrame:
        return facts.enrollment_facts(self.b, self.policy)

    @cached_property
    def conduct_facts(self) -> DataFrame:
        return facts.conduct_facts(self.b, self.policy)

    @cached_property
    def finance_facts(self) -> DataFrame:
        return facts.finance_facts(self.b)

    # summary
    @cached_property
    def stages(self) -> summary.SummaryStages:
        return summary.summary_stages(self.students, self.grade_facts, self.conduct_facts, self.finance_facts,
                                      self.terms, self.policy)

    @cached_property
    def summary(self) -> DataFrame:
        return summary.student_summary(self.students, self.grade_facts, self.conduct_facts, self.finance_facts,
                                       self.terms, self.policy, stages=self.stages)
