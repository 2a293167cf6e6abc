"""Export steps that turn raw responses into published tables, reports and models."""
