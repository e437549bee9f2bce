-- The resources from which the jobs that keep repeats build Silver.
SELECT * FROM unpacked_resources WHERE valid_resource
