"""Byte-level BPE with a pretrained vocabulary: transducer-based encoding and streaming decoding."""
