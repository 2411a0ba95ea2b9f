"""MLlib models that predict the rating and the mode of a visit."""
