"""Language model inference, evaluation, usage tracking and routing."""
