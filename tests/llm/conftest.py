import os
from pathlib import Path

import pandas as pd
import pytest
from tokenizers import Tokenizer

from sparkcurves.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from sparkcurves.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabularies() -> dict[str, Vocabulary]:
    return {name: Vocabulary.named(name) for name in (BYTE_TOKENIZER, WORD_TOKENIZER)}


@pytest.fixture(scope="session")
def libraries(vocabularies) -> dict[str, Tokenizer]:
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return {
        name: Tokenizer.from_file(str(tokenizer_dir / name)) for name in vocabularies
    }


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from texts, with doc_id starting at 0."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
