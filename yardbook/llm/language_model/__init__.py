"""An n-gram language model trained on a full corpus and stored in sharded tries."""
