import os
from pathlib import Path

import pytest

from legwork.llm.queries import TOKENIZER_DIR_ENV_VAR


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.fail(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder with the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR])
