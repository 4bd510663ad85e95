"""A class-based bigram language model for scoring text likelihood."""
