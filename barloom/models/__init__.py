"""Models trained on bar features. Input rows always come from `inputs.checkpoint_model_inputs`."""
