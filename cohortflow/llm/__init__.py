"""Preparation of language-model training data: clean, de-duplicate, mix, pack, shard, score."""
