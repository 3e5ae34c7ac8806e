"""Travel cost models: trends, price prediction and budget profiles."""
