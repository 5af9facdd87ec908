array_to_string(list_sort(list(DISTINCT concat(model, '|', serial_number))), ';') AS failed_disks
