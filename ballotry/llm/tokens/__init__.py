"""Store a corpus's token ids as Huffman-coded binary files."""
