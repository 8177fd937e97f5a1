"""The session and folders of the other tests, with the repository's top on the path for its pipeline module."""

from __future__ import annotations

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))
