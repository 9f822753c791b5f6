"""Operations of a training-data pipeline over text corpora; see the module docstrings."""
