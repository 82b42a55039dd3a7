"""Recommended settings reach a session built with them (own process)."""

from __future__ import annotations

import json
import os
import subprocess
import sys

SCRIPT = """
import json
from tally.config import build_session, recommended_settings
spark = build_session("settings-check", shuffle_partitions=16)
wanted = recommended_settings(16)
print(json.dumps({k: spark.conf.get(k) == v for k, v in wanted.items()}))
spark.stop()
"""


def test_build_session_applies_recommended_settings():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=repo, check=True, timeout=300, capture_output=True, text=True)
    applied = json.loads(done.stdout.strip().splitlines()[-1])
    assert applied and all(applied.values()), applied
