['ocp-test', 'ocp-prod', 'academic', 'barcelona', 'OpenStack', 'Storage']
