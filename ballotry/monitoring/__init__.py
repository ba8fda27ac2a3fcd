"""Pipeline health monitoring for the person service, the producer, the topic and its consumer."""
