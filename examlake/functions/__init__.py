"""Column expressions: identifier masking, text normalising, answer-sheet marks, statistics."""
