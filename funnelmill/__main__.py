from funnelmill.cli import main

main()
