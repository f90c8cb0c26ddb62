"""Column expressions for the text, time and JSON values found in device messages."""
