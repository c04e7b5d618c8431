import os

import pytest

from tillcast.llm.queries import load_standard_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of rank files")
    return load_standard_vocabulary()
