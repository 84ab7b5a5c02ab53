"""Test that a chain of stages resumes after a failure and cleans up its scratch data."""

from pathlib import Path

import pytest

from chartloom.llm.stages import run_stages
from chartloom.runtime.scratch import materialize, get_shared_folder
from chartloom.runtime.steps import StepFailedError
from tests.support import collect_row_counts


class StageChain:
    """Test pipeline with stages a to d, each of which appends its name to the text column."""

    def __init__(self, warehouse):
        self.warehouse, self.started = warehouse, ""
        self._before = self._stored()

    def run(self, failing: str = "", origin: str = "first input") -> None:
        def make_stage(name: str):
            def append_name(df):
                self.started += name
                suffix_expr = "raise_error('lost')" if name == failing else f"'{name}'"
                return materialize(df).selectExpr(
                    f"concat(text, {suffix_expr}) AS text"
                )

            return name, append_name

        df = self.warehouse.spark.sql("SELECT '' AS text")
        run_stages(
            df, list(map(make_stage, "abcd")), self.warehouse, {"d": "result"}, origin
        )

    def scratch(self) -> list[str]:
        return sorted(
            folder.name.partition("-")[0] for folder in self._stored() - self._before
        )

    def _stored(self) -> set[Path]:
        folder = Path(get_shared_folder(self.warehouse.spark).removeprefix("file:"))
        return {marker.parent for marker in folder.glob("chartloom/*/_SUCCESS")}


def test_completed_chain_cleans_up_scratch_and_is_not_rerun(warehouse):
    chain = StageChain(warehouse)
    chain.run()
    chain.run()
    assert (chain.started, chain.scratch()) == ("abcd", [])
    assert collect_row_counts(warehouse.read("result")) == {("abcd",): 1}


def test_failed_chain_resumes_after_last_completed_stage(warehouse):
    chain = StageChain(warehouse)
    with pytest.raises(StepFailedError, match="'c'"):
        chain.run(failing="c")
    assert chain.scratch() == ["b"] and not warehouse.tables()
    with pytest.raises(ValueError, match="other input"):
        chain.run(origin="second input")
    chain.run()
    assert (chain.started, chain.scratch()) == ("abccd", ["b"])
    assert collect_row_counts(warehouse.read("result")) == {("abcd",): 1}
