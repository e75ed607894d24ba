"""LLM text preprocessing: filtering, deduplication, decontamination, chat formatting and tokenization."""

from skyhazard.functions.kernels import register_pickle_by_value

register_pickle_by_value(__name__)
