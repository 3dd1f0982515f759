"""Where the test tables live: ``$TEST_DATA_DIR/<scale>/<name>.parquet``."""

from __future__ import annotations

import os


def data_root(scale: str) -> str:
    """The folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of the odd rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
