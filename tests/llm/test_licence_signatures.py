"""Each licence notice gives its own label, and no other."""

from __future__ import annotations

from pathlib import Path

import pytest

from stockyard.llm.licences import detections

NOTICES = [line.split(" | ", 1) for line in Path(__file__).with_name("licence_notices.txt").read_text("utf-8").splitlines() if line[0] != "#"]


@pytest.mark.parametrize(("label", "notice"), NOTICES)
def test_notice_gives_its_label(label, notice):
    assert {found for _, _, found, _ in detections(notice.lower().encode())} == {label}
