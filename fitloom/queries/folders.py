"""Helpers that build the paths of a dataset's Parquet tables."""


def table_path(folder: str, table_name: str) -> str:
    return f"{str(folder).rstrip('/')}/{table_name}.parquet"


def split_paths(folder: str, dataset: str, *splits: str) -> list[str]:
    """Return the table paths for the given dataset splits, such as ``income_train`` and ``income_dev``."""
    return [table_path(folder, f"{dataset}_{split}") for split in splits]
