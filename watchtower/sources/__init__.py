"""Reading, validating and decoding events and rule messages, and writing results."""
