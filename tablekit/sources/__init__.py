"""Table loading, landed text files and message-feed decoding."""
