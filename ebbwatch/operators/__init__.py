"""DataFrame transformations that turn raw events into features and labels."""
