"""Models trained on the generated samples to demonstrate their use and evaluate their quality."""
